import duckdb
import pytest
from scoopline.plans import report_jobs as rj

from . import people_model, replay_model
from .conftest import assert_matches_sql


def _model(folder):
    con = duckdb.connect()

    def q(sql):
        return con.execute(sql.replace("@", folder)).fetchall()

    roster = q("SELECT line_no, dni, full_name, mail, branch_ref, active, role, is_manager FROM '@/roster.parquet'")
    br = q("SELECT branch_id, name, street, number, floor, unit FROM '@/branches.parquet'")
    _, person, emp, adm, prov = people_model.load(roster, br, {r[0]: r[1] for r in br})
    if not prov:
        prov = {"30-00000000-0"}
    headers = {r[0]: r[1:] for r in q("SELECT order_id, state, admin_dni, branch_id, issuer_dni "
                                       "FROM '@/order_headers.parquet'")}
    dels = q("SELECT order_id, provider_dni, receiver_dni, received_at FROM '@/deliveries.parquet'")
    changes = q("SELECT seq, order_id, kind, new_state, set_admin, admin_dni, provider_dni, receiver_dni "
                "FROM '@/order_changes.parquet'")
    return replay_model.replay(headers, dels, changes, person, emp, adm, prov)


def test_replay_of_a_very_long_order(spark):
    """100,000 made-up admin changes of one order take one pass and keep their order."""
    from pyspark.sql import functions as F

    from scoopline.operators import lifecycle as lc
    from scoopline.operators.people import People

    person = spark.createDataFrame([("1", "A", None, None, 1, True)],
                                   "dni string, name string, birth_date date, mail string, branch_id long, active boolean")
    staff = People(None, person, spark.createDataFrame([("1", True)], "dni string, is_manager boolean"),
                   person.select("dni"), person.select("dni"), None)
    headers = spark.createDataFrame([(7, "emitido", None, 1, "1")],
                                    "order_id long, state string, admin_dni string, branch_id long, issuer_dni string")
    deliveries = spark.createDataFrame([], "order_id long, provider_dni string, receiver_dni string, "
                                           "received_at timestamp_ntz")
    n = 100_000
    text = lambda value: F.lit(value).cast("string")
    changes = spark.range(1, n + 1).select(
        F.col("id").alias("seq"), F.lit(7).cast("long").alias("order_id"), F.lit("update").alias("kind"),
        F.when(F.col("id") == n, "entregado").alias("new_state"), (F.col("id") == 5).alias("set_admin"),
        F.when(F.col("id") == 5, "1").alias("admin_dni"), text(None).alias("provider_dni"),
        text(None).alias("receiver_dni"), F.lit("2026-01-02").cast("timestamp_ntz").alias("ts"))
    r = lc.replay_changes(changes, headers, deliveries, staff)
    states = {x.state_after: (x.low, x.high) for x in r.results.groupBy("state_after").agg(
        F.min("seq").alias("low"), F.max("seq").alias("high")).collect()}
    assert states == {"emitido": (1, 4), "aprobado": (5, n - 1), "entregado": (n, n)}
    assert [(x.state, x.provider_dni, x.receiver_dni) for x in r.orders.collect()] == [("entregado", "1", "1")]
    written = lc.tables_after(r, headers, deliveries)
    assert written["delivery"].count() == 1 and written["rejected_changes"].count() == 0


def test_late_changes_and_dedupe_on_odd_rows(spark, odd_dir):
    assert_matches_sql(rj.late_change_report(spark, odd_dir), rj.LATE_CHANGE_REPORT_SQL, odd_dir)
    assert_matches_sql(rj.dedupe_change_log(spark, odd_dir), rj.DEDUPE_CHANGE_LOG_SQL, odd_dir)
