import math
import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from scoopline.session import build_session

    session = build_session("scoopline-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="scoopline-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for p in (alt, path):
        if os.path.isdir(p):
            return p
    pytest.skip("no odd-rows folder next to the data folders")


def normalize(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "tolist"):
        return normalize(v.tolist())
    return v


def plan_of(df) -> str:
    """The optimized plan as text."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, folder: str, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in out), key=repr)


ALL_TABLES = ("catalog_products", "catalog_groups", "name_aliases", "section_rules", "branches",
              "roster", "sheet_files", "order_files", "order_headers", "order_lines",
              "deliveries", "order_changes")


def assert_matches_sql(df, sql, folder):
    got = rows_of_spark(df)
    want = rows_of_duckdb(sql, folder, ALL_TABLES)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
