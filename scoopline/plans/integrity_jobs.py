"""Named jobs for database checks, master data and table maintenance: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..operators import integrity as ig
from ..operators import master as ms
from ..operators import people as pp
from ..operators.lifecycle import normalized_changes
from ..session import cut_lineage, fresh_path
from ..sources.tables_io import TableStore, save_tables
from ..tables import DATABASE_SCHEMAS, Inputs
from .people_jobs import stored_people


def master_data(spark: SparkSession, folder: str) -> ms.MasterData:
    t = Inputs(spark, folder)
    return ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)


def scan_master_csv(spark: SparkSession, folder: str) -> DataFrame:
    return ms.scan_master_csv(Inputs(spark, folder).catalog_products)


def resolve_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    return master_data(spark, folder).product_status.drop("name")


def load_master_data(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load categories, families, products and branches; write the four tables and the refused rows with reasons."""
    md = master_data(spark, folder)
    scanned = ms.scan_master_csv(Inputs(spark, folder).catalog_products)
    status = md.product_status.filter(~F.col("status").isin("loaded", "warned"))
    products = (scanned.filter(~F.col("valid")).select("line_no", "reason")
                .unionByName(status.select("line_no", F.coalesce("reason", "status").alias("reason"))))
    save_tables({"category": md.categories, "family": md.families, "product": md.products, "branch": md.branches,
                 "rejected_products": products, "rejected_branches": md.branch_rejects.select("branch_id", "reason")},
                out_dir or fresh_path(spark, "master-data"))
    return ms.master_data_rows(md)


def check_row_constraints(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return ig.check_row_constraints(t.branches, t.order_headers, t.order_lines, t.deliveries)


CHECK_ROW_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'branches' AS table_name, branch_id, NULL::BIGINT AS order_id, NULL::BIGINT AS product_id,
         unnest(list_filter([CASE WHEN name IS NULL THEN 'name_not_null' END,
                             CASE WHEN street IS NULL THEN 'street_not_null' END,
                             CASE WHEN locality IS NULL THEN 'locality_not_null' END,
                             CASE WHEN postcode IS NULL THEN 'postcode_not_null' END,
                             CASE WHEN number <= 0 THEN 'number_positive' END], lambda x: x IS NOT NULL)) AS reason
  FROM branches
  UNION ALL
  SELECT 'order_headers', NULL, order_id, NULL,
         unnest(list_filter([CASE WHEN state IS NULL THEN 'state_not_null' END,
                             CASE WHEN issued_at IS NULL THEN 'issued_at_not_null' END,
                             CASE WHEN branch_id IS NULL THEN 'branch_id_not_null' END,
                             CASE WHEN issuer_dni IS NULL THEN 'issuer_dni_not_null' END,
                             CASE WHEN state NOT IN ('emitido','aprobado','preparado','entregado','cancelado')
                                  THEN 'state_domain' END], lambda x: x IS NOT NULL))
  FROM order_headers
  UNION ALL
  SELECT 'order_lines', NULL, order_id, product_id,
         unnest(list_filter([CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
                             CASE WHEN product_id IS NULL THEN 'product_id_not_null' END,
                             CASE WHEN quantity IS NULL THEN 'quantity_not_null' END,
                             CASE WHEN quantity <= 0 THEN 'quantity_positive' END], lambda x: x IS NOT NULL))
  FROM order_lines
  UNION ALL
  SELECT 'deliveries', NULL, order_id, NULL,
         unnest(list_filter([CASE WHEN order_id IS NULL THEN 'order_id_not_null' END,
                             CASE WHEN provider_dni IS NULL THEN 'provider_dni_not_null' END,
                             CASE WHEN receiver_dni IS NULL THEN 'receiver_dni_not_null' END,
                             CASE WHEN received_at IS NULL THEN 'received_at_not_null' END], lambda x: x IS NOT NULL))
  FROM deliveries)
SELECT table_name, branch_id, order_id, product_id, reason, COUNT(*)::BIGINT AS n_rows
FROM v GROUP BY ALL
"""


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return ig.check_unique_keys(t.branches, t.order_headers, t.order_lines, t.deliveries, t.roster)


CHECK_UNIQUE_KEYS_SQL = """
SELECT 'order_headers.order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, COUNT(*)::BIGINT AS n_rows
FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'deliveries.order_id', CAST(order_id AS VARCHAR), COUNT(*) FROM deliveries
WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'order_lines.product_id,order_id', CAST(product_id AS VARCHAR) || '|' || CAST(order_id AS VARCHAR), COUNT(*)
FROM order_lines WHERE product_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'branches.branch_id', CAST(branch_id AS VARCHAR), COUNT(*) FROM branches
WHERE branch_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'branches.name,street,number,floor,unit',
       name || '|' || street || '|' || CAST(number AS VARCHAR) || '|' || COALESCE(floor, '') || '|' || COALESCE(unit, ''),
       COUNT(*) FROM branches WHERE name IS NOT NULL AND street IS NOT NULL AND number IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'roster.dni', dni, COUNT(*) FROM roster WHERE dni IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'roster.mail', mail, COUNT(*) FROM roster WHERE mail IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def _foreign(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    md = master_data(spark, folder)
    return ig.check_foreign_keys(t.order_headers, t.order_lines, t.deliveries, t.order_changes, t.branches,
                                 md.products, stored_people(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _foreign(spark, folder)


def validate_database(spark: SparkSession, folder: str) -> DataFrame:
    return ig.validate_database(check_row_constraints(spark, folder), check_unique_keys(spark, folder),
                                _foreign(spark, folder))


def delete_with_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders, then inactive people; write the remaining tables as new snapshots."""
    t = Inputs(spark, folder)
    people = stored_people(spark, folder)
    orders = t.order_headers.filter(F.col("state") == rules.CANCELLED).select("order_id")
    persons = people.person.filter(~F.col("active")).select("dni")
    result = cut_lineage(ig.delete_with_cascade(t.order_headers, t.order_lines, t.deliveries, people, orders, persons))
    store = TableStore(spark, out_dir or fresh_path(spark, "after-delete"))
    deleted = result.filter(F.col("outcome") == "deleted")
    gone_orders = deleted.filter(F.col("kind") == "order").select(F.col("key").cast("long").alias("order_id"))
    gone_people = deleted.filter(F.col("kind") == "person").select(F.col("key").alias("dni"))
    store.overwrite("order_header", t.order_headers.join(gone_orders, "order_id", "left_anti"))
    store.overwrite("order_line", t.order_lines.join(gone_orders, "order_id", "left_anti"))
    store.overwrite("delivery", t.deliveries.join(gone_orders, "order_id", "left_anti"))
    for name, df in (("person", people.person), ("employee", people.employee), ("admin", people.admin),
                     ("provider", people.provider)):
        store.overwrite(name, df.join(gone_people, "dni", "left_anti"))
    save_tables({"refused": result.filter("outcome = 'refused'").select("kind", "key", "blocked_by")}, store.root)
    return result.drop("blocked_by")


def rekey_with_cascade(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Drop the dots from stored dnis and carry the new values to every referencing column.

    Writes the changed tables and, as ``refused``, the changes that would collide.
    """
    t = Inputs(spark, folder)
    counts, tables = ig.rekey_people(stored_people(spark, folder), t.order_headers, t.deliveries, t.order_changes,
                                     F.regexp_replace(F.col("dni"), "\\.", ""))
    save_tables(tables, out_dir or fresh_path(spark, "rekeyed"))
    return counts


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert logged deliveries into the delivery table when their order has none yet."""
    t = Inputs(spark, folder)
    batch = (normalized_changes(t.order_changes).filter(F.col("kind") == "delivery")
             .select("order_id", "provider_dni", "receiver_dni", F.col("ts").alias("received_at"), "seq"))
    table = t.deliveries.select("order_id", "provider_dni", "receiver_dni", "received_at",
                                F.lit(None).cast("bigint").alias("seq"))
    out = ig.insert_if_absent(table, batch, ["order_id"], ["seq"],
                              ["received_at", "provider_dni", "receiver_dni"])
    return out.drop("seq")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    cats = ms.group_ids(t.catalog_groups, "category").select(F.lit("category").alias("kind"),
                                                              F.col("name").alias("natural_key"), "id")
    fams = ms.group_ids(t.catalog_groups, "family").select(F.lit("family").alias("kind"),
                                                            F.col("name").alias("natural_key"), "id")
    start = t.order_headers.select(F.coalesce(F.max("order_id"), F.lit(0)) + 1).scalar()
    orders = ig.dense_ids(t.order_files.select(F.col("source").alias("natural_key")).distinct(),
                          ["natural_key"], start)
    return cats.unionByName(fams).unionByName(orders.select(F.lit("order").alias("kind"), "natural_key", "id"))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    batch = Inputs(spark, folder).order_headers.drop("state", "issued_at")
    out = ig.apply_defaults(batch, "order_header")
    return out.select("order_id", "state", "issued_at", "branch_id", "issuer_dni", "admin_dni")


def write_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reset the eleven tables, seed branches and categories, append the category batch again."""
    t = Inputs(spark, folder)
    store = TableStore(spark, out_dir or fresh_path(spark, "tables"))
    store.reset()
    md = master_data(spark, folder)
    store.overwrite("branch", md.branches.drop("file_key"))
    store.overwrite("category", md.categories)
    again = ig.insert_if_absent(store.read("category"), md.categories, ["name"], ["category_id"],
                                ["category_id"]).filter(F.col("origin") == "batch").drop("origin")
    store.append("category", again)
    rows = []
    for table, schema in DATABASE_SCHEMAS.items():
        n = store.rows(table)
        rows += [(table, f.name, f.dataType.simpleString(), n) for f in schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, n_rows bigint")


APPLY_DEFAULTS_SQL = """
SELECT order_id, 'emitido' AS state, TIMESTAMP '2026-01-01 00:00:00' AS issued_at, branch_id, issuer_dni, admin_dni
FROM order_headers
"""

INSERT_IF_ABSENT_SQL = """
WITH t AS (SELECT order_id, provider_dni, receiver_dni, received_at,
                  ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY received_at, provider_dni, receiver_dni) AS r
           FROM deliveries),
b AS (SELECT order_id, provider_dni, receiver_dni, ts AS received_at,
             ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY seq) AS r
      FROM (SELECT DISTINCT * FROM order_changes) WHERE lower(trim(kind)) = 'delivery')
SELECT order_id, provider_dni, receiver_dni, received_at, 'table' AS origin FROM t WHERE r = 1
UNION ALL
SELECT order_id, provider_dni, receiver_dni, received_at, 'batch' FROM b
WHERE r = 1 AND order_id NOT IN (SELECT order_id FROM deliveries)
"""


SCAN_MASTER_CSV_SQL = """
WITH r AS (
  SELECT line_no,
         CASE WHEN regexp_full_match(trim(id_text), '[+-]?[0-9]+') THEN CAST(trim(id_text) AS BIGINT) END AS product_id,
         NULLIF(trim(name), '') AS name, NULLIF(trim(family), '') AS family, NULLIF(trim(category), '') AS category
  FROM catalog_products)
SELECT line_no, product_id, name, family, category,
       product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AS valid,
       CASE WHEN product_id IS NULL THEN 'bad_id' WHEN name IS NULL THEN 'missing_name'
            WHEN category IS NULL THEN 'missing_category' END AS reason
FROM r
"""
