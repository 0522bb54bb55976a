"""Named report jobs over a folder of input tables: ``job(spark, folder)``.

Each SQL constant states the same result for DuckDB over the same tables,
used as an independent check of the Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..tables import Inputs


def demand_by_product_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.demand_by_product_month(t.order_lines, t.order_headers)


DEMAND_BY_PRODUCT_MONTH_SQL = """
SELECT l.product_id, CAST(date_trunc('month', h.issued_at) AS DATE) AS month,
       SUM(l.quantity)::BIGINT AS units, COUNT(*)::BIGINT AS n_lines,
       COUNT(DISTINCT l.order_id)::BIGINT AS n_orders
FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
WHERE l.quantity > 0
GROUP BY 1, 2
"""


def top_products_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.top_products_by_branch(t.order_lines, t.order_headers, k=5)


TOP_PRODUCTS_BY_BRANCH_SQL = """
WITH u AS (
  SELECT h.branch_id, l.product_id, SUM(l.quantity)::BIGINT AS units
  FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
  WHERE l.quantity > 0 GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY branch_id ORDER BY units DESC, product_id) AS rank FROM u)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM r WHERE rank <= 5
"""


def forecast_branch_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.forecast_branch_demand(t.order_lines, t.order_headers)


def find_mistyped_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that look like a typing slip, such as one digit too many."""
    t = Inputs(spark, folder)
    return reports.find_mistyped_quantities(t.order_lines, t.order_headers)


FIND_MISTYPED_QUANTITIES_SQL = """
WITH l AS (SELECT l.*, h.branch_id, h.state FROM order_lines l JOIN order_headers h ON l.order_id = h.order_id
           WHERE l.quantity > 0),
u AS (SELECT branch_id, product_id, median(quantity)::DOUBLE AS usual, COUNT(*) AS n_lines FROM l GROUP BY 1, 2)
SELECT l.order_id, l.product_id, l.quantity, COUNT(*) AS n_rows, l.branch_id, l.state, u.usual, u.n_lines
FROM l JOIN u ON l.branch_id = u.branch_id AND l.product_id = u.product_id
WHERE l.quantity >= 10 * u.usual
GROUP BY ALL
"""


def branch_order_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_order_funnel(Inputs(spark, folder).order_headers)


BRANCH_ORDER_FUNNEL_SQL = """
SELECT branch_id, state, COUNT(*)::BIGINT AS n_orders,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY branch_id) AS share
FROM order_headers GROUP BY 1, 2
"""


def delivery_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.delivery_lead_times(t.order_headers, t.deliveries)


DELIVERY_LEAD_TIMES_SQL = """
WITH d AS (SELECT order_id, MIN(received_at) AS received_at FROM deliveries GROUP BY 1),
l AS (SELECT h.branch_id, date_diff('microsecond', h.issued_at, d.received_at) / 3.6e9 AS lead
      FROM order_headers h JOIN d ON h.order_id = d.order_id),
r AS (SELECT branch_id, lead, ROW_NUMBER() OVER (PARTITION BY branch_id ORDER BY lead) AS rk,
             COUNT(*) OVER (PARTITION BY branch_id) AS n FROM l)
SELECT branch_id, COUNT(*)::BIGINT AS n_orders, AVG(lead) AS mean_hours,
       MAX(CASE WHEN rk = (n * 50 + 99) // 100 THEN lead END) AS p50_hours,
       MAX(CASE WHEN rk = (n * 90 + 99) // 100 THEN lead END) AS p90_hours,
       MIN(lead) AS min_hours, MAX(lead) AS max_hours
FROM r GROUP BY 1
"""


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.approx_lead_time_quantiles(t.order_headers, t.deliveries)


def approx_distinct_products_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.approx_distinct_products_by_branch(t.order_lines, t.order_headers)


def staff_workload(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.staff_workload(t.order_headers, t.order_lines)


STAFF_WORKLOAD_SQL = """
WITH u AS (SELECT order_id, SUM(quantity) AS units FROM order_lines WHERE quantity > 0 GROUP BY 1)
SELECT h.issuer_dni, COUNT(*)::BIGINT AS n_orders, COUNT(DISTINCT h.branch_id)::BIGINT AS n_branches,
       COALESCE(SUM(u.units), 0)::BIGINT AS units, MIN(h.issued_at) AS first_issued,
       MAX(h.issued_at) AS last_issued
FROM order_headers h LEFT JOIN u ON h.order_id = u.order_id
GROUP BY 1
"""


def find_double_loaded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.find_double_loaded_orders(Inputs(spark, folder).order_headers)


FIND_DOUBLE_LOADED_ORDERS_SQL = """
SELECT source, COUNT(*)::BIGINT AS n_orders, MIN(order_id) AS kept_order_id,
       list_sort(list(order_id))[2:] AS duplicate_ids
FROM order_headers WHERE source IS NOT NULL
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def dedupe_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dedupe_change_log(Inputs(spark, folder).order_changes)


DEDUPE_CHANGE_LOG_SQL = """
SELECT seq, order_id, kind, new_state, set_admin, admin_dni, provider_dni, receiver_dni, ts,
       COUNT(*)::BIGINT AS n_copies
FROM order_changes GROUP BY ALL
"""


def late_change_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_change_report(Inputs(spark, folder).order_changes)


LATE_CHANGE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT seq, order_id, ts FROM order_changes),
p AS (SELECT *, MAX(ts) OVER (PARTITION BY order_id ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts FROM c)
SELECT seq, order_id, ts, prev_max_ts,
       date_diff('microsecond', ts, prev_max_ts) / 1e6 AS lag_seconds
FROM p WHERE prev_max_ts > ts
"""
