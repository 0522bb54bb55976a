"""Named end-to-end database jobs over a folder of input tables: ``job(spark, folder)``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.orders import OrderLoad
from ..session import fresh_path
from ..sources.bulk_text import to_lines, write_csv
from ..tables import Inputs
from . import database as db
from . import order_cycle
from .integrity_jobs import master_data

# The tables in the order in which a database with foreign keys can take them.
EXPORT_ORDER = ("category", "family", "product", "branch", "person", "employee", "admin", "provider", "order_header",
                "order_line", "delivery")


def sheets_to_orders(spark: SparkSession, folder: str) -> DataFrame:
    return db.sheets_to_orders(spark, folder).load.result


def reconcile_sheet_orders(spark: SparkSession, folder: str) -> DataFrame:
    return db.reconcile_sheet_orders(db.sheets_to_orders(spark, folder))


def rebuild_database(spark: SparkSession, folder: str) -> DataFrame:
    return db.table_report(db.rebuild_database(spark, folder))


def reload_data_only(spark: SparkSession, folder: str) -> DataFrame:
    return db.reload_data_only(spark, folder)


def resume_order_load(spark: SparkSession, folder: str) -> DataFrame:
    return db.resume_order_load(spark, folder)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return db.load_summary(spark, folder)


def list_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row that a full rebuild turns away, with its place in the input and the reason."""
    rebuilt = db.rebuild_database(spark, folder)
    return spark.read.parquet(f"{rebuilt.store.root}/rejected_rows")


def run_order_cycle(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load all order files, then apply the approvals, cancellations and deliveries logged against them."""
    t = Inputs(spark, folder)
    load = OrderLoad(db.file_records(t.order_files), t.order_files, master_data(spark, folder), db.people_with_provider(t))
    return order_cycle.run_order_cycle(load, t.file_changes, out_dir)


def export_database(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the database and write each table as CSV for bulk loading, parents before children.

    Returns the lines without the headers, each with its table and the table's
    place in the load order.
    """
    store = db.rebuild_database(spark, folder).store
    target = out_dir or fresh_path(spark, "export")
    lines = []
    for step, name in enumerate(EXPORT_ORDER, 1):
        table = store.read(name)
        write_csv(table, f"{target}/{step:02d}_{name}.csv")
        lines.append(to_lines(table).select(F.lit(step).alias("step"), F.lit(name).alias("table_name"), "line"))
    return reduce(DataFrame.unionByName, lines)
