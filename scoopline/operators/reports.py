"""Reports over the stored order tables: demand, funnels, lead times, staff.

Every report aggregates partially before it shuffles, so a hot product,
branch or employee never concentrates raw rows in one task; exact
percentiles rank rows with the range-partitioned scan of ``scans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from .scans import rank_within, running_max_before


def month_start(col) -> F.Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def positive_lines_of_stored_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines with quantity > 0 whose order exists, with the order's branch and month.

    Repeated identical lines count each time. Lines are summed per
    (order, product) before the join, so the join carries at most one row
    per order and product.
    """
    per_order = (lines.filter(F.col("quantity") > 0)
                 .groupBy("order_id", "product_id")
                 .agg(F.sum("quantity").cast("long").alias("units"),
                      F.count(F.lit(1)).alias("n_lines")))
    orders = headers.select("order_id", "branch_id", month_start("issued_at").alias("month"))
    return per_order.join(orders, "order_id", "inner")


def demand_by_product_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Units, line count and distinct orders per product and calendar month."""
    return (positive_lines_of_stored_orders(lines, headers)
            .groupBy("product_id", "month")
            .agg(F.sum("units").cast("long").alias("units"),
                 F.sum("n_lines").cast("long").alias("n_lines"),
                 F.count(F.lit(1)).cast("long").alias("n_orders")))


def top_products_by_branch(lines: DataFrame, headers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most units per branch; ties by product id."""
    per_branch = (positive_lines_of_stored_orders(lines, headers)
                  .groupBy("branch_id", "product_id")
                  .agg(F.sum("units").cast("long").alias("units")))
    w = Window.partitionBy("branch_id").orderBy(F.desc("units"), F.asc("product_id"))
    return (per_branch.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("branch_id", F.col("rank").cast("int"), "product_id", "units"))


def forecast_branch_demand(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Units expected next month per branch and product: the mean over all months, idle ones counted as zero.

    ``backtest`` is what the same rule, fitted without the last month, gives
    for that month; ``actual`` is what was sold in it.
    """
    monthly = positive_lines_of_stored_orders(lines, headers)
    first, last = (monthly.select(pick("month")).scalar() for pick in (F.min, F.max))
    n_months = F.months_between(last, first).cast("int") + 1
    totals = monthly.groupBy("branch_id", "product_id").agg(
        F.sum("units").alias("units"), F.sum(F.when(F.col("month") == last, F.col("units")).otherwise(0)).alias("actual"))
    return totals.select(
        "branch_id", "product_id", F.add_months(last, 1).alias("month"), (F.col("units") / n_months).alias("forecast"),
        F.col("actual").cast("long").alias("actual"),
        F.when(n_months > 1, (F.col("units") - F.col("actual")) / F.nullif(n_months - 1, F.lit(0))).alias("backtest"))


def picking_list(final_orders: DataFrame, headers: DataFrame, lines: DataFrame, products: DataFrame,
                 categories: DataFrame) -> DataFrame:
    """Units to prepare per branch and product over the orders that are approved but not yet prepared."""
    open_orders = (final_orders.filter(F.col("state") == rules.APPROVED).select("order_id").distinct()
                   .join(headers.select("order_id", "branch_id", "issued_at").distinct(), "order_id"))
    per_order = lines.filter("quantity > 0").groupBy("order_id", "product_id").agg(F.sum("quantity").alias("units"))
    wanted = per_order.join(open_orders, "order_id").groupBy("branch_id", "product_id").agg(
        F.sum("units").cast("long").alias("units"), F.count_distinct("order_id").alias("n_orders"),
        F.min("issued_at").alias("oldest_issued_at"))
    names = products.join(categories.withColumnRenamed("name", "category"), "category_id", "left").select(
        "product_id", F.col("name").alias("product"), "category")
    return wanted.join(names, "product_id", "left").select(
        "branch_id", "product_id", "product", "category", "units", "n_orders", "oldest_issued_at")


def find_mistyped_quantities(lines: DataFrame, headers: DataFrame, factor: int = 10) -> DataFrame:
    """Order lines with at least ``factor`` times the quantity that the branch usually orders of the product.

    Usual is the median over all stored lines of the branch and product. It is
    read off the number of lines per quantity, so a group is as large as its
    number of different quantities, not of lines.
    """
    counted = (lines.filter("quantity > 0").groupBy("order_id", "product_id", "quantity")
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .join(headers.select("order_id", "branch_id", "state"), "order_id"))
    usual = (counted.groupBy("branch_id", "product_id", "quantity").agg(F.sum("n_rows").alias("n"))
             .groupBy("branch_id", "product_id")
             .agg(F.percentile("quantity", 0.5, F.col("n")).alias("usual"), F.sum("n").alias("n_lines")))
    # No median is below 1, so smaller quantities need not be compared.
    return (counted.filter(F.col("quantity") >= factor).join(usual, ["branch_id", "product_id"])
            .filter(F.col("quantity") >= factor * F.col("usual"))
            .select("order_id", "product_id", "quantity", "n_rows", "branch_id", "state", "usual", "n_lines"))


def order_backlog_by_day(history: DataFrame, headers: DataFrame) -> DataFrame:
    """Orders waiting per branch and state at the end of each day on which any order changed, and their mean age.

    ``history`` holds the states of each order by ``step``. The highest step
    begun by the end of a day counts, so a state ends on the first day of any
    later step. Orders that enter and leave a state are summed per day, and the
    running totals are carried over the days without a change.
    """
    dated = history.select("order_id", "state", (-F.col("step")).alias("from_last"),
                           (-F.unix_date(F.to_date("valid_from"))).alias("minus_day"))
    steps = running_max_before(dated, ["order_id"], ["from_last"], "minus_day", "minus_end").select(
        "order_id", "state", (-F.col("minus_day")).alias("day"), (-F.col("minus_end")).alias("end"))
    # One row per calendar day, whatever the number of orders.
    days = steps.select("day").distinct().withColumn("position", F.row_number().over(Window.orderBy("day")))

    orders = headers.select("order_id", "branch_id", F.unix_date(F.to_date("issued_at")).alias("issued"))
    waiting = (steps.filter(F.col("state").isin(rules.ISSUED, rules.APPROVED, rules.PREPARED)).join(orders, "order_id")
               .withColumn("start", F.greatest("day", "issued")).filter("end is null or start < end"))
    moves = (waiting.select("branch_id", "state", "issued", F.explode(F.array(
                F.struct(F.col("start").alias("day"), F.lit(1).alias("n")),
                F.struct(F.col("end").alias("day"), F.lit(-1).alias("n")))).alias("move"))
             .groupBy("branch_id", "state", F.col("move.day").alias("day"))
             .agg(F.sum("move.n").alias("n"), F.sum(F.col("move.n") * F.col("issued")).alias("issued")))
    by_day = Window.partitionBy("branch_id", "state").orderBy("position")
    end = F.coalesce(F.lead("position").over(by_day), days.select(F.count(F.lit(1)) + 1).scalar())
    totals = moves.join(days, "day").select(
        "branch_id", "state", F.sum("n").over(by_day).alias("n_orders"), F.sum("issued").over(by_day).alias("issued"),
        F.col("position").alias("first"), (end - 1).alias("last"))
    return (totals.filter("n_orders > 0")
            .withColumn("position", F.explode(F.sequence(F.col("first").cast("long"), F.col("last").cast("long"))))
            .join(days, "position")
            .select(F.date_from_unix_date("day").alias("day"), "branch_id", "state", "n_orders",
                    (F.col("day") - F.col("issued") / F.col("n_orders")).alias("mean_age_days")))


def branch_order_funnel(headers: DataFrame) -> DataFrame:
    """Orders per branch and stored state, with the state's share of the branch."""
    counts = headers.groupBy("branch_id", "state").agg(F.count(F.lit(1)).alias("n_orders"))
    total = Window.partitionBy("branch_id")
    return counts.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(total))


def hours_between(start, end) -> F.Column:
    """Exact hours from ``start`` to ``end`` (zone-free timestamps), as a double."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})").cast("double") / F.lit(3.6e9)


def delivery_leads(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Hours from issue to the earliest receipt, per delivered order."""
    first = deliveries.groupBy("order_id").agg(F.min("received_at").alias("received_at"))
    return (headers.select("order_id", "branch_id", "issued_at")
            .join(first, "order_id", "inner")
            .select("order_id", "branch_id", hours_between("issued_at", "received_at").alias("lead")))


def exact_percentiles(values: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Nearest-rank percentiles per key: the value at rank ceil(p * n / 100)."""
    ranked = rank_within(values, [key], [value], rank_col="_r", size_col="_n")
    picks = [F.max(F.when(F.col("_r") == F.expr(f"(_n * {p} + 99) div 100"), F.col(value))).alias(name)
             for name, p in percents.items()]
    return ranked.groupBy(key).agg(*picks)


def delivery_lead_times(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count, mean, nearest-rank median and 90th percentile, min and max lead per branch."""
    leads = delivery_leads(headers, deliveries)
    stats = leads.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg("lead").alias("mean_hours"),
        F.min("lead").alias("min_hours"), F.max("lead").alias("max_hours"))
    pct = exact_percentiles(leads, "branch_id", "lead", {"p50_hours": 50, "p90_hours": 90})
    return (stats.join(pct, "branch_id", "inner")
            .select("branch_id", "n_orders", "mean_hours", "p50_hours", "p90_hours",
                    "min_hours", "max_hours"))


def approx_lead_time_quantiles(headers: DataFrame, deliveries: DataFrame,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead per branch.

    ``percentile_approx`` keeps a mergeable quantile sketch per group whose
    rank error is at most n / accuracy, and always returns an observed value.
    """
    leads = delivery_leads(headers, deliveries)
    q = F.percentile_approx("lead", [0.5, 0.9, 0.99], accuracy)
    return (leads.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
            .select("branch_id", "n_orders", F.col("_q")[0].alias("q50"),
                    F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")))


def approx_distinct_products_by_branch(lines: DataFrame, headers: DataFrame,
                                       lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct products per branch and month, and the exact line count.

    A DataSketches HLL sketch per group (relative error about 1.6% at
    ``lg_config_k`` 12) is exact for small counts and merges across
    partitions without shuffling raw rows.
    """
    positive = lines.filter(F.col("quantity") > 0).select("order_id", "product_id")
    orders = headers.select("order_id", "branch_id", month_start("issued_at").alias("month"))
    # Sketch per order first, then union sketches per branch and month.
    per_order = positive.groupBy("order_id").agg(
        F.hll_sketch_agg("product_id", lg_config_k).alias("_sk"), F.count(F.lit(1)).alias("_n"))
    joined = per_order.join(orders, "order_id", "inner")
    return (joined.groupBy("branch_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("long").alias("approx_products"),
                 F.sum("_n").cast("long").alias("n_lines")))


def staff_workload(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, distinct branches, units and first and last issue time per issuer."""
    units = (lines.filter(F.col("quantity") > 0).groupBy("order_id")
             .agg(F.sum("quantity").cast("long").alias("units")))
    orders = headers.select("order_id", "issuer_dni", "branch_id", "issued_at")
    return (orders.join(units, "order_id", "left")
            .groupBy("issuer_dni")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count_distinct("branch_id").alias("n_branches"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
                 F.min("issued_at").alias("first_issued"),
                 F.max("issued_at").alias("last_issued")))


def find_double_loaded_orders(headers: DataFrame) -> DataFrame:
    """Sources held by two or more orders: the order to keep and the duplicates."""
    grouped = (headers.filter(F.col("source").isNotNull())
               .groupBy("source")
               .agg(F.count(F.lit(1)).alias("n_orders"), F.min("order_id").alias("kept_order_id")))
    dupes = grouped.filter(F.col("n_orders") >= 2)
    others = (headers.join(dupes.select("source", "kept_order_id"), "source", "inner")
              .filter(F.col("order_id") != F.col("kept_order_id"))
              .groupBy("source")
              .agg(F.array_sort(F.collect_list("order_id")).alias("duplicate_ids")))
    return dupes.join(others, "source", "left").select(
        "source", "n_orders", "kept_order_id",
        F.coalesce("duplicate_ids", F.array().cast("array<bigint>")).alias("duplicate_ids"))


CHANGE_COLUMNS = ["seq", "order_id", "kind", "new_state", "set_admin", "admin_dni",
                  "provider_dni", "receiver_dni", "ts"]


def dedupe_change_log(changes: DataFrame) -> DataFrame:
    """One row per distinct change, with the number of stored copies."""
    return changes.groupBy(*CHANGE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change log with repeated copies of a change removed."""
    return changes.select(*CHANGE_COLUMNS).dropDuplicates(["seq"])


def late_change_report(changes: DataFrame) -> DataFrame:
    """Changes whose event time is earlier than that of an earlier change of the order."""
    log = distinct_changes(changes).select("seq", "order_id", "ts")
    with_prev = running_max_before(log, ["order_id"], ["seq"], "ts", "prev_max_ts")
    return (with_prev.filter(F.col("prev_max_ts") > F.col("ts"))
            .select("seq", "order_id", "ts", "prev_max_ts",
                    (F.expr("timestampdiff(MICROSECOND, ts, prev_max_ts)").cast("double") / 1e6)
                    .alias("lag_seconds")))
