"""Jobs on a small made-up chain, against rows worked out by hand from the rules."""

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from scoopline.operators import orders, people
from scoopline.plans import (cleaning, database, database_jobs, integrity_jobs, people_jobs,
                             )
from scoopline.plans.order_cycle import run_order_cycle
from scoopline.session import cut_lineage
from scoopline.sources import order_files as of
from scoopline.sources.bulk_text import from_lines, to_lines
from scoopline.sources.sheets import read_sheet_folder
from scoopline.tables import DATABASE_SCHEMAS, Inputs

from .small_chain import day, write_small_chain

AS_OF = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("chain"))
    write_small_chain(spark, path)
    return path


@pytest.fixture(scope="module")
def rebuilt(spark, folder):
    return database.rebuild_database(spark, folder)


@pytest.fixture(scope="module")
def shared(spark, folder, rebuilt):
    """What many jobs begin with, worked out once."""
    t = Inputs(spark, folder)
    staff = people.load_people_by_role(t.roster, t.branches)
    load = orders.OrderLoad(database.file_records(t.order_files), t.order_files, rebuilt.md, rebuilt.people)
    return staff, load


def _read(spark, root, table):
    return sorted((tuple(r) for r in spark.read.parquet(f"{root}/{table}").collect()), key=repr)


def test_order_cycle_leaves_tables(spark, folder, tmp_path):
    database_jobs.run_order_cycle(spark, folder, str(tmp_path))
    orders_now = {r.order_id: r.state for r in spark.read.parquet(f"{tmp_path}/order_header").collect()}
    assert orders_now == {1: "cancelado", 2: "entregado"}
    delivered = {order for order, state in orders_now.items() if state == "entregado"}
    assert {r[0] for r in _read(spark, tmp_path, "delivery")} == delivered
    assert _read(spark, tmp_path, "order_line") == [(10, 2, 3), (13, 1, 4)]
    assert _read(spark, tmp_path, "rejected_files") == [("b.csv", "rejected_roles")]
    assert _read(spark, tmp_path, "rejected_changes") == [
        (3, "norte_1.csv", "cancel_after_approval"), (5, "c.csv", "order_cancelled"), (6, "zzz.csv", "no_order"),
        (7, "b.csv", "no_order")]


def test_delivered_update_without_delivery_gets_one(spark, folder, shared):
    changes = Inputs(spark, folder).file_changes.filter("seq = 1")
    later = changes.select((F.col("seq") + 1).alias("seq"), "source", "kind", F.lit("entregado").alias("new_state"),
                           F.lit(False).alias("set_admin"), F.lit(None).cast("string").alias("admin_dni"),
                           "provider_dni", "receiver_dni", "ts")
    row = next(r for r in run_order_cycle(shared[1], changes.union(later)).collect() if r.source == "norte_1.csv")
    assert (row.state, row.provider_dni, row.receiver_dni, row.received_at) == ("entregado", "6", "1", AS_OF)


def test_export_can_be_read_back(spark, folder, tmp_path, rebuilt):
    lines = database_jobs.export_database(spark, folder, str(tmp_path))
    for name, schema in DATABASE_SCHEMAS.items():
        stored = sorted(map(repr, rebuilt.store.read(name).collect()))
        assert sorted(map(repr, from_lines(lines.filter(F.col("table_name") == name), schema).collect())) == stored
        parts = sorted(glob.glob(os.path.join(str(tmp_path), f"*_{name}.csv", "part-*")))
        text = "".join(open(part, encoding="utf-8", newline="").read() for part in parts)
        header, *rows = csv.reader(text.splitlines(keepends=True))
        assert header == schema.names and len(rows) == len(stored)


def test_bulk_text_keeps_odd_texts(spark):
    texts = ["", None, " a ", 'say "x"', "a,b", "two\nlines", "back\\slash", '"', "ñ", "NULL"]
    table = spark.createDataFrame([(i, t, None if i % 2 else dt.date(2025, 1, 2), bool(i % 2), day(1, i))
                                   for i, t in enumerate(texts)], "i int, t string, d date, b boolean, at timestamp_ntz")
    lines = to_lines(table)
    assert [r.line for r in lines.limit(4).collect()] == [
        '0,"",2025-01-02,false,2025-01-01 00:00:00', "1,,,true,2025-01-01 01:00:00",
        "2, a ,2025-01-02,false,2025-01-01 02:00:00", '3,"say ""x""",,true,2025-01-01 03:00:00']
    assert from_lines(lines, table.schema).collect() == table.collect()


def test_written_tables(spark, folder, tmp_path, rebuilt):
    integrity_jobs.load_master_data(spark, folder, str(tmp_path / "master"))
    assert _read(spark, tmp_path / "master", "rejected_branches") == [(3, "duplicate_address"), (4, "number_positive")]
    assert [r[0] for r in _read(spark, tmp_path / "master", "rejected_products")] == [3, 4, 6, 7]
    people_jobs.ensure_default_provider(spark, folder, str(tmp_path / "provider"))
    assert _read(spark, tmp_path / "provider", "provider") == [("6",)]
    integrity_jobs.delete_with_cascade(spark, folder, str(tmp_path / "deleted"))
    assert _read(spark, tmp_path / "deleted", "refused") == [("person", "1.1", "deliveries.receiver_dni")]
    integrity_jobs.rekey_with_cascade(spark, folder, str(tmp_path / "rekeyed"))
    assert "11" in {r[0] for r in _read(spark, tmp_path / "rekeyed", "person")}
    counts = dict(_read(spark, rebuilt.store.root, "load_summary"))
    assert counts["orders_created"] == rebuilt.store.rows("order_header") == 3 and counts["sheets_failed"] == 2


def test_a_provider_is_added_where_none_exists(spark, folder):
    t = Inputs(spark, folder)
    staff = people.load_people_by_role(t.roster.filter("role <> 'proveedor'"), t.branches)
    assert tuple(people.ensure_default_provider(staff).first()) == ("30-00000000-0", True)
    added = people.with_default_provider(staff, t.branches)
    assert [r.dni for r in added.provider.collect()] == ["30-00000000-0"]
    assert added.person.filter("dni = '30-00000000-0'").select("name", "branch_id", "active").collect() == [
        ("Proveedor Default", 7, True)]


def test_clean_lines_load_like_the_written_files(spark, rebuilt, tmp_path):
    p = rebuilt.sheets
    written = cut_lineage(cleaning.write_clean_sheets(p.clean, p.readable_sources, str(tmp_path)))
    direct = database.clean_line_records(written)
    files = read_sheet_folder(spark, f"{tmp_path}/*")
    aliases = {**dict(database.rules.ORDER_FILE_ALIASES), "id": ("product_id",), "product": ("product",),
               "category": ("category",), "family": ("family",), "date": ("sheet_date",)}
    read = orders.RECORD_COLUMNS
    again = of.line_quantities(of.scan_aliased_orders(files, tuple(aliases.items()))).select(*read)
    assert sorted(map(repr, direct.select(*read).collect())) == sorted(map(repr, again.collect()))
