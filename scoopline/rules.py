"""Business constants shared by the jobs.

These values fix the meaning of the data: the order states, the head-office
branch, the placeholder provider, the categories that use the narrow sheet
layout, the header aliases of order files and the tokens a spreadsheet
export writes for a missing value. Operators take them as arguments with
these defaults, so a caller can change any rule without touching code.
"""

from __future__ import annotations

import datetime as _dt

# Order states, in the order of the workflow.
ISSUED = "emitido"
APPROVED = "aprobado"
PREPARED = "preparado"
DELIVERED = "entregado"
CANCELLED = "cancelado"
ORDER_STATES = (ISSUED, APPROVED, PREPARED, DELIVERED, CANCELLED)

# Roster roles, matched exactly.
ROLE_EMPLOYEE = "empleado"
ROLE_ADMIN = "administrador"
ROLE_PROVIDER = "proveedor"

# Name of the head-office branch; admins and providers must belong to it.
HQ_NAME = "Casa Central"

# Placeholder provider created when the provider table is empty.
DEFAULT_PROVIDER_DNI = "30-00000000-0"
DEFAULT_PROVIDER_NAME = "Proveedor Default"

# Fixed "now" so that loads repeat exactly.
DEFAULT_AS_OF = _dt.datetime(2026, 1, 1, 0, 0, 0)

# Categories (in match form) whose sheet block has no shop-stock cell:
# product, back stock, amount to send.
NARROW_CATEGORIES = (
    "diet",
    "salsas",
    "cuadrados",
    "chocolates",
    "postre envasado",
    "agregados",
    "bolsas",
    "insumos",
    "utiles",
    "para postre",
)

# Similarity cutoff of the fuzzy product matcher.
FUZZY_CUTOFF = 0.88

# Section headings, first rule wins: (label, kind, text). kind is
# "diet" (contains tacita and diet, or equals diet) or "prefix".
SECTION_LABEL_RULES = (
    ("diet", "diet", "diet"),
    ("tartas", "prefix", "tartas"),
    ("tortas_heladas", "prefix", "tortas heladas"),
    ("tortas", "prefix", "tortas"),
    ("cajas", "prefix", "cajas"),
    ("salsas", "prefix", "salsas"),
    ("cuadrados", "prefix", "cuadrados"),
    ("postre_envasado", "prefix", "postre envasado"),
)

# Section whose rewrite rules see the cell before the alias rewrite.
UNALIASED_SECTIONS = ("cajas",)

# Strings that a spreadsheet export writes for a missing value; a sheet
# cell exactly equal to one of them reads as empty.
MISSING_VALUE_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Sheet field delimiters, in tie-break order.
DELIMITER_CANDIDATES = (";", ",", "|", "\t")
DEFAULT_DELIMITER = ";"

# Bytes of a sheet used to pick its delimiter, and to find its date.
DELIMITER_SAMPLE_BYTES = 4096
DATE_SAMPLE_BYTES = 20000
DATE_SAMPLE_LINES = 30

# Order-file header aliases: field -> accepted headers (lower case, trimmed).
ORDER_FILE_ALIASES = (
    ("id", ("id", "id_producto", "producto_id")),
    ("product", ("producto", "nombre_producto", "item", "nombre")),
    ("category", ("categoria", "cat")),
    ("family", ("familia", "fam")),
    ("branch", ("sucursal",)),
    ("quantity", ("cantidad", "cant", "qty", "unidades")),
    ("date", ("fecha_emision", "fecha", "timestamp")),
    ("employee", ("dni_empleado", "empleado_dni", "dni_emp", "dniemp")),
    ("admin", ("dni_admin", "admin_dni", "dni_adm", "dniadm")),
)

# Every alias name; columns with other headers may carry quantities.
KNOWN_ORDER_HEADERS = tuple(a for _, names in ORDER_FILE_ALIASES for a in names)

# Formats of order-file dates, tried in order (Spark datetime patterns).
ORDER_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "d/M/yyyy", "d/M/yyyy HH:mm")

# Name of the clean file written for a sheet: prefix + source stem + ".csv".
CLEAN_FILE_PREFIX = "pedidos_suc_"
