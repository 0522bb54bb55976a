import csv
import glob
import os

from pyspark.sql import functions as F

from scoopline.plans import sheet_jobs as sj
from scoopline.plans.cleaning import write_clean_sheets

from .conftest import plan_of, rows_of_spark


def _read_all(root):
    out = {}
    for path in sorted(glob.glob(os.path.join(root, "*", "*.csv"))):
        with open(path, "rb") as fh:
            out[os.path.relpath(path, root)] = fh.read()
    return out


def test_written_files_sorted_and_repeatable(spark, small_dir, tmp_path):
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    rows = sj.write_clean_sheets(spark, small_dir, a).collect()
    sj.write_clean_sheets(spark, small_dir, b)
    first, second = _read_all(a), _read_all(b)
    assert first == second and first
    sources = {r.source for r in sj.quarantine_bad_files(spark, small_dir).collect()}
    readable = {r.source for r in sj.scan_sheet_files(spark, small_dir).collect()} - sources
    assert {k.split(os.sep)[0] for k in first} == readable
    for name, data in first.items():
        assert os.path.basename(name).startswith("pedidos_suc_")
        recs = list(csv.reader(data.decode("utf-8").splitlines()))
        assert recs[0] == ["product_id", "product", "family", "category", "pozo", "salon", "mandar", "sheet_date"]
        keys = [(r[3], r[2], r[1]) for r in recs[1:]]
        assert keys == sorted(keys)
    assert len(rows) == sum(len(d.decode("utf-8").splitlines()) - 1 for d in first.values())


def test_a_task_writes_its_sheets_one_after_the_other(spark, tmp_path):
    # made-up clean rows; the second sheet has none
    clean = spark.createDataFrame(
        [("a.csv", "2", "Lime", "", "ices", 1.0, float("nan"), 0.5, None), ("a.csv", "1", "Fig", "", "ices", 0.0, None, 3.0, None),
         ("c.csv", "1", "Fig", "", "ices", 1.0, 2.0, 3.0, "01/02/2025")],
        "source string, product_id string, product string, family string, category string, pozo double, "
        "salon double, mandar double, sheet_date string")
    sources = spark.createDataFrame([("a.csv",), ("b.csv",), ("c.csv",)], "source string")
    rows = write_clean_sheets(clean, sources, str(tmp_path))
    assert "FlatMapGroups" not in plan_of(rows)
    assert sorted((r.source, r.line_no, r.product, r.salon) for r in rows.collect()) == [
        ("a.csv", 1, "Fig", None), ("a.csv", 2, "Lime", None), ("c.csv", 1, "Fig", 2.0)]
    head = "product_id,product,family,category,pozo,salon,mandar,sheet_date\n"
    assert {name[:5]: data.decode() for name, data in _read_all(str(tmp_path)).items()} == {
        "a.csv": head + "1,Fig,,ices,0.0,,3.0,\n2,Lime,,ices,1.0,,0.5,\n", "b.csv": head,
        "c.csv": head + "1,Fig,,ices,1.0,2.0,3.0,01/02/2025\n"}


def test_one_sheet_equals_batch_rows(spark, small_dir):
    batch = sj.clean_sheets(spark, small_dir)
    first = batch.select(F.min("source")).first()[0]
    one = sj.clean_one_sheet(spark, small_dir)
    assert rows_of_spark(one) == rows_of_spark(batch.filter(F.col("source") == first))


def test_one_sheet_missing_source_is_an_error(spark, small_dir):
    import pytest

    with pytest.raises(ValueError):
        sj.clean_one_sheet(spark, small_dir, source="no_such_sheet.csv")
