import duckdb
import pytest

from scoopline.operators import people as pp
from scoopline.tables import Inputs

from . import people_model


def _model(folder):
    con = duckdb.connect()
    roster = con.execute(f"SELECT line_no, dni, full_name, mail, branch_ref, active, role, is_manager "
                         f"FROM '{folder}/roster.parquet'").fetchall()
    br = con.execute(f"SELECT branch_id, name, street, number, floor, unit FROM '{folder}/branches.parquet'").fetchall()
    names = dict((r[0], r[1]) for r in br)
    return people_model.load(roster, br, names)


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_roster_load_matches_sequential_model(spark, which, request):
    folder = request.getfixturevalue(which)
    t = Inputs(spark, folder)
    got = pp.load_people_by_role(t.roster, t.branches)
    out, person, emp, adm, prov = _model(folder)
    assert {r.line_no: (r.outcome, r.reason) for r in got.outcomes.collect()} == out
    assert {r.dni: (r.name, r.branch_id, r.mail, r.active) for r in got.person.collect()} == person
    assert {r.dni: r.is_manager for r in got.employee.collect()} == emp
    assert {r.dni for r in got.admin.collect()} == adm
    assert {r.dni for r in got.provider.collect()} == prov


def test_mail_chain_needs_several_passes(spark):
    # made-up roster: line 2 is blocked by line 1's mail, which frees line 3's mail for dni C
    rows = [
        (1, "A", "Ana", None, "m1", "7", True, "empleado", True),
        (2, "B", "Beto", None, "m1", "7", True, "empleado", True),
        (3, "B", "Beto", None, "m2", "7", True, "empleado", True),
        (4, "C", "Caro", None, "m2", "7", True, "empleado", True),
        (5, "C", "Caro", None, "m3", "7", True, "empleado", True),
        (6, "D", "Dani", None, "m3", "7", True, "administrador", None),
    ]
    roster = spark.createDataFrame(rows, "line_no long, dni string, full_name string, birth_date date, mail string, "
                                         "branch_ref string, active boolean, role string, is_manager boolean")
    branches = spark.createDataFrame([(7, "Casa Central", "Calle", 1, None, None, "X", "1000", None)],
                                     "branch_id long, name string, street string, number int, floor string, "
                                     "unit string, locality string, postcode string, file_key string")
    got = pp.load_people_by_role(roster, branches)
    res = {r.line_no: (r.outcome, r.reason) for r in got.outcomes.collect()}
    want, *_ = people_model.load([(r[0], r[1], r[2], r[4], r[5], r[6], r[7], r[8]) for r in rows],
                                 [(7, "Casa Central", "Calle", 1, None, None)], {7: "Casa Central"})
    assert res == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hq_roles_match_sql(spark, which, request):
    from scoopline.plans import people_jobs as pj

    from .conftest import assert_matches_sql

    folder = request.getfixturevalue(which)
    assert_matches_sql(pj.validate_hq_roles(spark, folder), pj.VALIDATE_HQ_ROLES_SQL, folder)
