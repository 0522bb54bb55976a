"""The shareable copy of the order database."""

import re

import pytest

from scoopline.operators import people
from scoopline.plans import people_jobs
from scoopline.tables import Inputs


@pytest.fixture(scope="module")
def staff(spark, small_dir):
    t = Inputs(spark, small_dir)
    return people.load_people_by_role(t.roster, t.branches)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_copy_hides_people_and_keeps_verdicts(spark, small_dir, staff, tmp_path, monkeypatch):
    monkeypatch.setattr(people_jobs, "stored_people", lambda *_: staff)
    t = Inputs(spark, small_dir)
    out = str(tmp_path / "copy")
    orders = people_jobs.pseudonymize_database(spark, small_dir, out, secret="made up for the test")
    saved = {name: spark.read.parquet(f"{out}/{name}") for name in (
        "person", "employee", "admin", "provider", "order_headers", "deliveries", "order_changes")}
    stored = {"person": staff.person, "employee": staff.employee, "admin": staff.admin, "provider": staff.provider,
              "order_headers": t.order_headers, "deliveries": t.deliveries, "order_changes": t.order_changes}

    # Rows are told apart by their other columns and matched by sorting on the true id.
    ids = {}
    by_order = {r.order_id: r for r in orders.collect()}
    for r in t.order_headers.collect():
        for column in ("issuer_dni", "admin_dni"):
            ids.setdefault(r[column], set()).add(by_order[r.order_id][column])
    assert ids.pop(None) == {None}
    assert all(len(found) == 1 for found in ids.values())
    new = {old: found.pop() for old, found in ids.items()}
    assert len(set(new.values())) == len(new)

    hide = people_jobs.pseudonyms.pseudonym("made up for the test")
    for name, table in stored.items():
        columns = [c for c in table.columns if c not in ("name", "mail", "birth_date")]
        expected = table.select(*(hide(c).alias(c) if c.endswith("dni") else c for c in columns))
        assert _rows(saved[name].select(*columns)) == _rows(expected), name
    assert saved["person"].filter("name <> dni or mail is not null or birth_date is not null").count() == 0
    assert all(re.fullmatch("[0-9a-f]{64}", r.dni) for r in saved["person"].select("dni").collect())

    hidden = people.People(None, saved["person"], saved["employee"], saved["admin"], saved["provider"], None)
    assert _rows(people.validate_order_roles(orders, hidden)) == _rows(people.validate_order_roles(t.order_headers, staff))


def test_pseudonyms_depend_on_the_secret_and_the_exact_text(spark):
    texts = spark.createDataFrame([("1.1",), ("11",), ("11 ",), ("",), (None,)], "dni string")

    def hidden(secret):
        return [r[0] for r in texts.select(people_jobs.pseudonyms.pseudonym(secret)("dni")).collect()]

    assert hidden("a") == hidden("a")
    assert len(set(hidden("a") + hidden("b"))) == 9
    assert hidden("a")[-1] is None
