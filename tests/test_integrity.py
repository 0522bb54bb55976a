import pytest

from scoopline.plans import integrity_jobs as ij

from .conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_row_constraints_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(ij.check_row_constraints(spark, folder), ij.CHECK_ROW_CONSTRAINTS_SQL, folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unique_keys_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(ij.check_unique_keys(spark, folder), ij.CHECK_UNIQUE_KEYS_SQL, folder)


def test_first_wins_matches_sequential_inserts(spark):
    from scoopline.operators.integrity import first_wins

    # made-up rows: line 2 collides with 1 on name, which frees id 2 for line 3
    rows = [(1, 1, "x", 10), (2, 2, "x", 10), (3, 2, "y", 10), (4, 3, "y", 10), (5, 3, "z", None), (6, 4, "z", None)]
    df = spark.createDataFrame(rows, "line_no int, product_id int, name string, fam int")
    got = {r.line_no: r.dup_key for r in first_wins(df, "line_no", [["product_id"], ["name", "fam"]]).collect()}
    kept_ids, kept_names, want = set(), set(), {}
    for line, pid, name, fam in rows:
        if pid in kept_ids:
            want[line] = 0
        elif fam is not None and (name, fam) in kept_names:
            want[line] = 1
        else:
            want[line] = None
            kept_ids.add(pid)
            if fam is not None:
                kept_names.add((name, fam))
    assert got == want


def test_surrogate_keys_dense_and_repeatable(spark, small_dir):
    a = sorted(map(tuple, ij.assign_surrogate_keys(spark, small_dir).collect()))
    b = sorted(map(tuple, ij.assign_surrogate_keys(spark, small_dir).collect()))
    assert a == b
    for kind in ("category", "family", "order"):
        ids = sorted(r[2] for r in a if r[0] == kind)
        assert ids == list(range(ids[0], ids[0] + len(ids)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_defaults_and_insert_if_absent_match_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(ij.apply_defaults(spark, folder), ij.APPLY_DEFAULTS_SQL, folder)
    assert_matches_sql(ij.insert_if_absent(spark, folder), ij.INSERT_IF_ABSENT_SQL, folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scan_master_csv_matches_sql(spark, which, request):
    folder = request.getfixturevalue(which)
    assert_matches_sql(ij.scan_master_csv(spark, folder), ij.SCAN_MASTER_CSV_SQL, folder)
