import pytest

from scoopline.plans import report_jobs as rj

from .conftest import assert_matches_sql

CASES = [
    (rj.demand_by_product_month, rj.DEMAND_BY_PRODUCT_MONTH_SQL),
    (rj.top_products_by_branch, rj.TOP_PRODUCTS_BY_BRANCH_SQL),
    (rj.branch_order_funnel, rj.BRANCH_ORDER_FUNNEL_SQL),
    (rj.delivery_lead_times, rj.DELIVERY_LEAD_TIMES_SQL),
    (rj.staff_workload, rj.STAFF_WORKLOAD_SQL),
    (rj.find_mistyped_quantities, rj.FIND_MISTYPED_QUANTITIES_SQL),
    (rj.find_double_loaded_orders, rj.FIND_DOUBLE_LOADED_ORDERS_SQL),
    (rj.dedupe_change_log, rj.DEDUPE_CHANGE_LOG_SQL),
    (rj.late_change_report, rj.LATE_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    exact = {r.branch_id: r for r in rj.delivery_lead_times(spark, mid_dir).collect()}
    approx = rj.approx_lead_time_quantiles(spark, mid_dir).collect()
    assert {r.branch_id for r in approx} == set(exact)
    from scoopline.operators.reports import delivery_leads
    from scoopline.tables import Inputs

    t = Inputs(spark, mid_dir)
    leads = {}
    for r in delivery_leads(t.order_headers, t.deliveries).collect():
        leads.setdefault(r.branch_id, []).append(r.lead)
    for r in approx:
        vals = sorted(leads[r.branch_id])
        n = len(vals)
        assert r.n_orders == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "estimate must be an observed lead"
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_within_error(spark, mid_dir):
    import duckdb

    got = {(r.branch_id, r.month): r for r in rj.approx_distinct_products_by_branch(spark, mid_dir).collect()}
    con = duckdb.connect()
    want = con.execute(f"""
        SELECT h.branch_id, CAST(date_trunc('month', h.issued_at) AS DATE), COUNT(DISTINCT l.product_id), COUNT(*)
        FROM '{mid_dir}/order_lines.parquet' l JOIN '{mid_dir}/order_headers.parquet' h USING (order_id)
        WHERE l.quantity > 0 GROUP BY 1, 2""").fetchall()
    assert len(got) == len(want)
    within5 = 0
    for b, m, d, n in want:
        r = got[(b, m)]
        assert r.n_lines == n
        if d < 50:
            assert r.approx_products == d
        assert abs(r.approx_products - d) <= 0.10 * d
        within5 += abs(r.approx_products - d) <= 0.05 * d
    assert within5 >= 0.95 * len(want)
