import datetime as dt

from scoopline.functions.text import match_form_py
from scoopline.plans import sheet_jobs as sj

from .conftest import normalize


def _clean(spark, folder):
    bad = {r.source for r in sj.quarantine_bad_files(spark, folder).collect()}
    readable = {r.source for r in sj.scan_sheet_files(spark, folder).select("source").collect()} - bad
    catalog = spark.read.parquet(f"{folder}/catalog_products.parquet")
    names = catalog.select("line_no", "id_text", "name", "family", "category").collect()
    return [tuple(r) for r in sj.clean_sheets(spark, folder).collect()], readable, names


def test_audit_missing_by_id_and_name(spark, small_dir):
    clean, readable, cat = _clean(spark, small_dir)
    ids = {}
    names = {}
    for r in clean:
        ids.setdefault(r[0], set()).add(r[1])
        names.setdefault(r[0], set()).add(match_form_py(r[2], repair=False))
    want_id, want_name = set(), set()
    for s in readable:
        miss = [(ln, (i or "").strip(), n) for ln, i, n, f, c in cat if (i or "").strip() not in ids.get(s, set())]
        want_id |= {(s, ln, i, n, len(miss)) for ln, i, n in miss}
        missn = [(ln, n) for ln, i, n, f, c in cat if match_form_py(n, repair=False) not in names.get(s, set())]
        want_name |= {(s, ln, n, len(missn)) for ln, n in missn}
    assert {tuple(r) for r in sj.audit_missing_by_id(spark, small_dir).collect()} == want_id
    assert {tuple(r) for r in sj.audit_missing_by_name(spark, small_dir).collect()} == want_name


def test_sheet_send_totals(spark, small_dir):
    clean, _, _ = _clean(spark, small_dir)
    want = {}
    for s, pid, prod, fam, cat, pozo, salon, mandar, date in clean:
        if date is None:
            continue
        d = dt.datetime.strptime(date, "%d/%m/%Y").date()
        week = d - dt.timedelta(days=d.weekday())
        acc = want.setdefault((pid, week), [0.0, 0.0, set()])
        acc[0] += mandar
        acc[1] += pozo + (salon or 0.0)
        acc[2].add(s)
    want = {k: (normalize(v[0]), normalize(v[1]), len(v[2])) for k, v in want.items()}
    got = {(r.product_id, r.week): (normalize(r.mandar_total), normalize(r.stock_total), r.n_sheets)
           for r in sj.sheet_send_totals(spark, small_dir).collect()}
    assert got == want
