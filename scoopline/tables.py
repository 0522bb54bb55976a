"""Reading the input tables and the declared schemas of the order database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Input tables of a data folder, one Parquet file each.
INPUT_TABLES = (
    "catalog_products", "catalog_groups", "name_aliases", "section_rules",
    "branches", "roster", "sheet_files", "order_files", "order_headers",
    "order_lines", "deliveries", "order_changes", "file_changes",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy accessor for the tables of one folder: ``Inputs(spark, f).roster``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


S, L, I, B, D, TS = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.BooleanType(), T.DateType(), T.TimestampNTZType())

# The eleven tables of the order database, parents first.
DATABASE_SCHEMAS: dict[str, T.StructType] = {
    "branch": T.StructType([_f("branch_id", L, False), _f("name", S, False), _f("street", S, False),
                            _f("number", I), _f("floor", S), _f("unit", S),
                            _f("locality", S, False), _f("postcode", S, False)]),
    "category": T.StructType([_f("category_id", L, False), _f("name", S, False)]),
    "family": T.StructType([_f("family_id", L, False), _f("name", S, False)]),
    "person": T.StructType([_f("dni", S, False), _f("name", S, False), _f("birth_date", D),
                            _f("mail", S), _f("branch_id", L), _f("active", B, False)]),
    "employee": T.StructType([_f("dni", S, False), _f("is_manager", B, False)]),
    "admin": T.StructType([_f("dni", S, False)]),
    "provider": T.StructType([_f("dni", S, False)]),
    "product": T.StructType([_f("product_id", L, False), _f("name", S, False),
                             _f("category_id", L, False), _f("family_id", L)]),
    "order_header": T.StructType([_f("order_id", L, False), _f("state", S, False),
                                  _f("issued_at", TS, False), _f("branch_id", L, False),
                                  _f("issuer_dni", S, False), _f("admin_dni", S)]),
    "delivery": T.StructType([_f("order_id", L, False), _f("provider_dni", S, False),
                              _f("receiver_dni", S, False), _f("received_at", TS, False)]),
    "order_line": T.StructType([_f("product_id", L, False), _f("order_id", L, False),
                                _f("quantity", I, False)]),
}

TABLE_ORDER = tuple(DATABASE_SCHEMAS)
