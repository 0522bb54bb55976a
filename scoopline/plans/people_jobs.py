"""Named roster and role jobs over a folder of input tables: ``job(spark, folder)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ..operators import people as pp
from ..operators import pseudonyms
from ..session import fresh_path
from ..sources.tables_io import save_tables
from ..tables import Inputs


def stored_people(spark: SparkSession, folder: str) -> pp.People:
    t = Inputs(spark, folder)
    return pp.load_people_by_role(t.roster, t.branches)


def load_people_by_role(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the roster; write the people and role tables, the refused lines, and the number of lines per outcome."""
    people = stored_people(spark, folder)
    refused = people.outcomes.filter("outcome = 'rejected'").select("line_no", "dni", "reason")
    save_tables({"person": people.person, "employee": people.employee, "admin": people.admin,
                 "provider": people.provider, "rejected_lines": refused,
                 "outcome_counts": people.outcomes.groupBy("outcome").count()},
                out_dir or fresh_path(spark, "people"))
    return people.outcomes


def validate_hq_roles(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return pp.validate_hq_roles(t.roster, t.branches)


def validate_branch_transfers(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return pp.validate_branch_transfers(t.roster, stored_people(spark, folder), t.branches)


def people_role_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return pp.people_role_conflicts(stored_people(spark, folder))


def validate_order_roles(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return pp.validate_order_roles(t.order_headers, stored_people(spark, folder))


def open_orders_with_inactive_staff(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return pp.open_orders_with_inactive_staff(t.order_headers, stored_people(spark, folder))


def ensure_default_provider(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The provider for deliveries; writes the person and provider tables, with a placeholder if there was none."""
    t = Inputs(spark, folder)
    people = stored_people(spark, folder)
    added = pp.with_default_provider(people, t.branches)
    save_tables({"person": added.person, "provider": added.provider}, out_dir or fresh_path(spark, "provider"))
    return pp.ensure_default_provider(people)


def pseudonymize_database(spark: SparkSession, folder: str, out_dir: str | None = None,
                          secret: str | None = None) -> DataFrame:
    """Write a copy of people, orders, deliveries and changes that can be shared; returns its orders.

    Pass the same ``secret`` again to get the same pseudonyms. Without one
    they are drawn anew in each run.
    """
    t = Inputs(spark, folder)
    copy = pseudonyms.pseudonymize(stored_people(spark, folder), {
        "order_headers": t.order_headers, "deliveries": t.deliveries, "order_changes": t.order_changes},
        secret or secrets.token_hex(32))
    target = out_dir or fresh_path(spark, "pseudonymized")
    save_tables(copy, target)
    return spark.read.schema(copy["order_headers"].schema).parquet(f"{target.rstrip('/')}/order_headers")


VALIDATE_HQ_ROLES_SQL = """
WITH r AS (SELECT line_no, dni, role,
                  CASE WHEN regexp_full_match(trim(branch_ref), '[+-]?[0-9]+') THEN CAST(trim(branch_ref) AS BIGINT)
                  END AS branch,
                  (SELECT MIN(branch_id) FROM branches WHERE name = 'Casa Central') AS hq
           FROM roster WHERE role IN ('administrador', 'proveedor'))
SELECT line_no, dni, role, branch,
       CASE WHEN branch = hq THEN 'ok' ELSE 'rejected' END AS verdict,
       CASE WHEN branch = hq THEN NULL WHEN hq IS NULL THEN 'no_hq' ELSE 'not_hq' END AS reason
FROM r
"""
