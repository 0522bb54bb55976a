"""Planning reports on small made-up tables."""

import datetime as dt
import random
from collections import defaultdict

from scoopline.operators import reports
from scoopline.plans.cleaning import stock_used_between_sheets, suggest_send_amounts


def _day(text):
    return dt.datetime.fromisoformat(text)


def _orders(spark):
    headers = spark.createDataFrame(
        [(1, 10, _day("2025-01-05")), (2, 10, _day("2025-03-09")), (3, 20, _day("2025-03-01"))],
        "order_id long, branch_id long, issued_at timestamp_ntz")
    lines = spark.createDataFrame([(1, 7, 6), (2, 7, 3), (2, 7, 3), (3, 7, 4), (3, 8, 0), (9, 7, 5), (3, 9, 1)],
                                  "order_id long, product_id long, quantity int")
    return headers, lines


def test_forecast_counts_idle_months(spark):
    got = {(r.branch_id, r.product_id): (str(r.month), r.forecast, r.actual, r.backtest)
           for r in reports.forecast_branch_demand(*reversed(_orders(spark))).collect()}
    assert got == {(10, 7): ("2025-04-01", 4.0, 6, 3.0), (20, 7): ("2025-04-01", 4 / 3, 4, 0.0),
                   (20, 9): ("2025-04-01", 1 / 3, 1, 0.0)}


def test_picking_list_holds_approved_orders_only(spark):
    headers, lines = _orders(spark)
    states = spark.createDataFrame([(1, "aprobado"), (2, "aprobado"), (3, "entregado")], "order_id long, state string")
    products = spark.createDataFrame([(7, "Lime", 1, None)],
                                     "product_id long, name string, category_id long, family_id long")
    categories = spark.createDataFrame([(1, "Ices")], "category_id long, name string")
    got = reports.picking_list(states, headers, lines, products, categories).collect()
    assert [tuple(r) for r in got] == [(10, 7, "Lime", "Ices", 12, 2, _day("2025-01-05"))]


def test_stock_used_follows_sheet_dates(spark):
    clean = spark.createDataFrame(
        [("north_b.csv", "7", "02/02/2025", 1.0, 1.0, 5.0), ("north_a.csv", "7", "10/02/2025", 2.0, 1.0, 0.0),
         ("north_a.csv", "7", "10/02/2025", 1.0, 0.0, 1.0), ("north_c.csv", "7", "01/03/2025", 0.0, 9.0, 0.0),
         ("north_c.csv", "8", "01/03/2025", 1.0, None, 0.0), ("elsewhere.csv", "7", "03/03/2025", 1.0, 1.0, 1.0)],
        "source string, product_id string, sheet_date string, pozo double, salon double, mandar double")
    branches = spark.createDataFrame([(4, "north")], "branch_id long, file_key string")
    got = sorted(tuple(r) for r in stock_used_between_sheets(clean, branches).collect())
    assert got == [(4, "7", "north_a.csv", "north_b.csv", 8, 2.0, 5.0, 4.0, 3.0),
                   (4, "7", "north_c.csv", "north_a.csv", 19, 4.0, 1.0, 9.0, -4.0)]


def _sheets(spark, last_order: float):
    return spark.createDataFrame(
        [("north_a.csv", "7", "01/02/2025", 1.0, 9.0, 2.0), ("north_b.csv", "7", "03/02/2025", 1.0, 1.0, 5.0),
         ("north_c.csv", "7", "03/02/2025", 1.0, 1.0, 9.0), ("north_d.csv", "7", "13/02/2025", 0.0, 1.0, last_order),
         ("north_a.csv", "8", "01/02/2025", 1.0, 1.0, 1.0), ("north_b.csv", "9", "03/02/2025", 1.0, 1.0, 1.0),
         ("north_c.csv", "9", "03/02/2025", 1.0, 2.0, 4.0)],
        "source string, product_id string, sheet_date string, pozo double, salon double, mandar double")


def test_suggested_amounts_last_until_the_next_sheet(spark):
    branches = spark.createDataFrame([(4, "north")], "branch_id long, file_key string")
    for asked in (3.0, 80.0):
        got = sorted(tuple(r) for r in suggest_send_amounts(_sheets(spark, asked), branches).collect())
        # Product 7: 10 used in 2 days and 10 in 10 days, so 3 a day for 6 days, less 1 in stock.
        assert got == [(4, "7", "north_d.csv", 1.0, asked, 3.0, 6.0, 17.0),
                       (4, "9", "north_c.csv", 3.0, 4.0, None, None, None)]


def _state(steps):
    return max(steps, key=lambda s: s[1])[2]


def test_backlog_counts_the_highest_step_begun(spark):
    rng = random.Random(5)
    states = ["emitido", "aprobado", "preparado", "entregado", "cancelado", None, "Aprobado"]
    history, headers = [], []
    for order in range(60):
        issued = rng.choice([0, 3, 4, 10, 30])
        headers.append((order, order % 3, dt.datetime(2025, 1, 1, 5) + dt.timedelta(days=issued)))
        for step in range(rng.randint(1, 5)):
            begun = issued if step == 0 else max(0, issued + rng.randint(-3, 12))
            history.append((order, step, rng.choice(states), dt.datetime(2025, 1, 1, rng.randint(0, 23)) + dt.timedelta(days=begun)))
    want = defaultdict(list)
    for day in {h[3].date() for h in history}:
        for order, branch, issued in headers:
            begun = [h for h in history if h[0] == order and h[3].date() <= day]
            if begun and issued.date() <= day and _state(begun) in states[:3]:
                want[day, branch, _state(begun)].append((day - issued.date()).days)
    got = reports.order_backlog_by_day(
        spark.createDataFrame(history, "order_id long, step int, state string, valid_from timestamp_ntz"),
        spark.createDataFrame(headers, "order_id long, branch_id long, issued_at timestamp_ntz")).collect()
    assert {(r.day, r.branch_id, r.state): (r.n_orders, round(r.mean_age_days, 9)) for r in got} == {
        key: (len(ages), round(sum(ages) / len(ages), 9)) for key, ages in want.items()}
    assert len(got) == len(want)
