"""A whole order cycle: load order files, then apply what was logged against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import lifecycle as lc
from ..operators import orders as od
from ..session import cut_lineage, fresh_path
from ..sources.tables_io import save_tables
from ..tables import DATABASE_SCHEMAS


def changes_of_new_orders(changes: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct changes with the id of the order loaded from their file, null where there is none.

    When the changes were logged, the orders had no ids yet.
    """
    return changes.dropDuplicates(["seq"]).join(headers.select("source", "order_id"), "source", "left")


def run_order_cycle(load: od.OrderLoad, changes: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Apply a change log to orders just loaded; one row per file with its order's final state and delivery.

    ``changes`` names orders by ``source``, the file they come from. Writes
    the order, line and delivery tables as they are in the end, and the refused
    files, lines and changes with reasons.
    """
    spark = changes.sparkSession
    target = out_dir or fresh_path(spark, "order-cycle")
    log = cut_lineage(changes_of_new_orders(changes, load.headers), "file-changes")
    none = spark.createDataFrame([], DATABASE_SCHEMAS["delivery"])
    replayed = lc.replay_changes(log.filter("order_id is not null"), load.headers, none, load.people, load.as_of)
    verdicts = log.select("seq", "source").join(replayed.results.select("seq", "verdict", "reason"), "seq", "left").select(
        "seq", "source", F.coalesce("verdict", F.lit("rejected")).alias("verdict"),
        F.when(F.col("verdict").isNull(), F.lit("no_order")).otherwise(F.col("reason")).alias("reason"))
    tables = lc.tables_after(replayed, load.headers, none)
    refused = od.load_tables(load)
    save_tables({"order_header": tables["order_header"], "order_line": load.lines, "delivery": tables["delivery"],
                 "rejected_files": refused["rejected_files"], "rejected_lines": refused["rejected_lines"],
                 "rejected_changes": verdicts.filter("verdict = 'rejected'").drop("verdict")}, target)
    counts = verdicts.groupBy("source").agg(F.count_if(F.col("verdict") == "ok").alias("n_accepted"),
                                            F.count_if(F.col("verdict") == "rejected").alias("n_rejected"))
    orders = replayed.orders.select("order_id", "state", "admin_dni", "provider_dni", "receiver_dni", "received_at")
    return (load.outcomes.select("source", "status", "order_id").join(orders, "order_id", "left")
            .join(counts, "source", "left")
            .select("source", "status", "state", "admin_dni", "provider_dni", "receiver_dni", "received_at",
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_accepted", "n_rejected"))))
