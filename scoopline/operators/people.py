"""Loading the staff roster into people and roles, and the role rules.

The roster is processed as if line by line, but set-based:

* Row checks (branch reference, known branch, name) need no context.
* The first accepted line of a dni creates the person. A new person is
  refused when its mail equals the mail of a person created by an earlier
  line (another dni), and an admin or provider line is refused unless the
  person's branch is the head office. Mail makes dnis depend on each other,
  so the creating line per dni is found by a fixpoint: start from the first
  candidate of each dni, recompute which candidates are blocked by earlier
  creators of the same mail, and repeat until nothing changes. Each pass
  fixes at least the earliest wrong decision, and in practice two or three
  passes suffice. Every pass is a join on mail plus an aggregation per dni.
* Later lines of a stored dni only add roles, judged per dni with
  aggregations (first admin line, first provider line, first employee
  line), never by collecting a dni's lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..session import cut_lineage

_INT = "^[+-]?[0-9]+$"


def strip(c: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def integer_ref(c: Column) -> Column:
    """Trimmed text read as a whole number, else null."""
    t = strip(c)
    return F.when(t.rlike(_INT), t.try_cast("long"))


def stored_branches(branches: DataFrame) -> DataFrame:
    """Branches with a ``reason`` when the master-data load rejects them (null when accepted).

    Rejected: a number of 0 or less (null passes), or a name and address
    (floor and unit null read as empty) already held by a smaller accepted
    branch id; an address with a null part never collides. The branch list
    is bounded master data, so one window over it is cheap.
    """
    ok_number = F.col("number").isNull() | (F.col("number") > 0)
    has_null = F.col("name").isNull() | F.col("street").isNull() | F.col("number").isNull()
    w = Window.partitionBy("name", "street", "number", F.coalesce("floor", F.lit("")),
                           F.coalesce("unit", F.lit("")))
    first = F.min(F.when(ok_number, F.col("branch_id"))).over(w)
    reason = (F.when(~ok_number, F.lit("number_positive"))
              .when(~has_null & (first < F.col("branch_id")), F.lit("duplicate_address")))
    return branches.withColumn("reason", reason)


def accepted_branches(branches: DataFrame) -> DataFrame:
    return stored_branches(branches).filter(F.col("reason").isNull()).drop("reason")


def hq_branch_id(branches: DataFrame, hq_name: str = rules.HQ_NAME) -> Column:
    """Scalar: lowest branch id named exactly ``hq_name`` (null when none)."""
    return branches.filter(F.col("name") == hq_name).select(F.min("branch_id")).scalar()


@dataclass
class People:
    """Result of the roster load: outcomes per line and the four stored tables."""

    outcomes: DataFrame
    person: DataFrame
    employee: DataFrame
    admin: DataFrame
    provider: DataFrame
    first_lines: DataFrame

    def materialized(self) -> "People":
        """The same tables, written once to the shared folder as one role table and the outcomes.

        Later plans reference the people and their roles many times; reading
        one small Parquet table keeps those plans from re-deriving the roster
        load at every reference.
        """
        e = self.employee.select("dni", F.lit(True).alias("is_employee"), "is_manager")
        a = self.admin.select("dni", F.lit(True).alias("is_admin"))
        v = self.provider.select("dni", F.lit(True).alias("is_provider"))
        roles = cut_lineage(
            self.person.join(e, "dni", "left").join(a, "dni", "left").join(v, "dni", "left")
            .join(self.first_lines, "dni", "left"), "people-roles")
        outcomes = cut_lineage(self.outcomes, "people-outcomes")
        return People(outcomes,
                      roles.select("dni", "name", "birth_date", "mail", "branch_id", "active"),
                      roles.filter(F.col("is_employee")).select("dni", "is_manager"),
                      roles.filter(F.col("is_admin")).select("dni"),
                      roles.filter(F.col("is_provider")).select("dni"),
                      roles.select("dni", "first_line"))


def load_people_by_role(roster: DataFrame, branches: DataFrame, hq_name: str = rules.HQ_NAME) -> People:
    """Split the roster into people and roles; reject whole lines that break a rule."""
    stored = accepted_branches(branches).select(F.col("branch_id").alias("_bid"))
    hq = hq_branch_id(accepted_branches(branches), hq_name)
    lines = roster.select("line_no", "dni", "full_name", "birth_date", "mail", "active", "role", "is_manager",
                          integer_ref(F.col("branch_ref")).alias("branch"))
    lines = lines.join(stored, F.col("branch") == F.col("_bid"), "left")
    row_reason = (F.when(F.col("branch").isNull(), F.lit("bad_branch"))
                  .when(F.col("_bid").isNull(), F.lit("unknown_branch"))
                  .when(F.col("full_name").isNull(), F.lit("missing_name")))
    lines = lines.withColumn("row_reason", row_reason).drop("_bid")
    lines = lines.withColumn("hq_role", F.coalesce(F.col("role").isin(rules.ROLE_ADMIN, rules.ROLE_PROVIDER),
                                                   F.lit(False)))
    lines = lines.withColumn("own_hq", F.coalesce(F.col("branch") == hq, F.lit(False)))
    valid = cut_lineage(lines.filter(F.col("row_reason").isNull()).drop("row_reason"))
    cand = valid.filter(~F.col("hq_role") | F.col("own_hq"))

    # Only a mail used by two or more dnis can block a line, so the fixpoint
    # runs on the dnis that own such a line; every other dni is created by
    # its first candidate line.
    mail_dnis = (valid.filter(F.col("mail").isNotNull()).groupBy("mail")
                 .agg(F.count_distinct("dni").alias("_nd")).filter(F.col("_nd") >= 2).select("mail"))
    contested_dnis = valid.join(mail_dnis, "mail", "left_semi").select("dni").distinct()
    c_valid = valid.join(contested_dnis, "dni", "left_semi")
    c_cand = cand.join(contested_dnis, "dni", "left_semi")

    def blocked_lines(creators: DataFrame) -> DataFrame:
        first_by_mail = (creators.filter(F.col("mail").isNotNull()).groupBy("mail")
                         .agg(F.min(F.struct(F.col("line_no").alias("cl"), F.col("dni").alias("cd"))).alias("c")))
        return (c_valid.filter(F.col("mail").isNotNull()).join(first_by_mail, "mail", "inner")
                .filter((F.col("c.cd") != F.col("dni")) & (F.col("c.cl") < F.col("line_no")))
                .select("line_no"))

    def creators_given(pool: DataFrame, blocked: DataFrame | None) -> DataFrame:
        c = pool if blocked is None else pool.join(blocked, "line_no", "left_anti")
        first = c.groupBy("dni").agg(F.min("line_no").alias("line_no"))
        return first.join(valid.select("line_no", "mail"), "line_no", "inner")

    contested = cut_lineage(creators_given(c_cand, None))
    while contested.limit(1).count() > 0:
        nxt = cut_lineage(creators_given(c_cand, blocked_lines(contested)))
        diff = (nxt.alias("n").join(contested.alias("o"), "dni", "full")
                .filter(~F.col("n.line_no").eqNullSafe(F.col("o.line_no"))).limit(1).count())
        contested = nxt
        if diff == 0:
            break
    settled = creators_given(cand.join(contested_dnis, "dni", "left_anti"), None)
    creators = settled.unionByName(contested)
    blocked = blocked_lines(contested).withColumn("_blocked", F.lit(True))

    c = creators.select("dni", F.col("line_no").alias("c_line"))
    person_rows = valid.join(creators.select("line_no"), "line_no", "inner")
    person = person_rows.select(
        "dni", F.col("full_name").alias("name"), "birth_date", "mail", F.col("branch").alias("branch_id"),
        F.coalesce("active", F.lit(True)).alias("active"), F.col("line_no").alias("c_line"))
    ctx = (valid.join(c, "dni", "left")
           .join(person.select("dni", F.col("branch_id").alias("stored_branch")), "dni", "left")
           .join(blocked, "line_no", "left")
           .withColumn("stored_hq", F.coalesce(F.col("stored_branch") == hq, F.lit(False))))
    after = F.col("c_line").isNotNull() & (F.col("line_no") >= F.col("c_line"))
    firsts = (ctx.filter(after).groupBy("dni").agg(
        F.min(F.when((F.col("role") == rules.ROLE_ADMIN) & F.col("stored_hq"), F.col("line_no"))).alias("f_admin"),
        F.min(F.when((F.col("role") == rules.ROLE_PROVIDER) & F.col("stored_hq"), F.col("line_no"))).alias("f_prov"),
        F.min(F.when(F.col("role") == rules.ROLE_EMPLOYEE, F.col("line_no"))).alias("f_emp")))
    ctx = ctx.join(firsts, "dni", "left")
    role = F.col("role")
    before = F.col("c_line").isNull() | (F.col("line_no") < F.col("c_line"))
    outcome_reason = (
        F.when(before, F.struct(F.lit("rejected").alias("o"),
                                F.when(F.col("_blocked"), F.lit("duplicate_mail"))
                                .otherwise(F.lit("not_hq")).alias("r")))
        .when(F.col("line_no") == F.col("c_line"), F.struct(F.lit("loaded").alias("o"), F.lit(None).cast("string").alias("r")))
        .when(role == rules.ROLE_ADMIN,
              F.when(F.col("f_admin").isNotNull() & (F.col("line_no") > F.col("f_admin")),
                     F.struct(F.lit("rejected").alias("o"), F.lit("duplicate_admin").alias("r")))
              .when(~F.col("stored_hq"), F.struct(F.lit("rejected").alias("o"), F.lit("not_hq").alias("r")))
              .otherwise(F.struct(F.lit("loaded").alias("o"), F.lit(None).cast("string").alias("r"))))
        .when(role == rules.ROLE_PROVIDER,
              F.when(~F.col("stored_hq"), F.struct(F.lit("rejected").alias("o"), F.lit("not_hq").alias("r")))
              .when(F.col("line_no") == F.col("f_prov"),
                    F.struct(F.lit("loaded").alias("o"), F.lit(None).cast("string").alias("r")))
              .otherwise(F.struct(F.lit("skipped").alias("o"), F.lit(None).cast("string").alias("r"))))
        .when((role == rules.ROLE_EMPLOYEE) & (F.col("line_no") == F.col("f_emp")),
              F.struct(F.lit("loaded").alias("o"), F.lit(None).cast("string").alias("r")))
        .otherwise(F.struct(F.lit("skipped").alias("o"), F.lit(None).cast("string").alias("r"))))
    judged = ctx.select("line_no", "dni", outcome_reason.alias("x"), "role", "is_manager", "f_admin",
                        "f_prov", "f_emp")
    invalid = lines.filter(F.col("row_reason").isNotNull()).select(
        "line_no", "dni", F.lit("rejected").alias("outcome"), F.col("row_reason").alias("reason"))
    outcomes = judged.select("line_no", "dni", F.col("x.o").alias("outcome"), F.col("x.r").alias("reason")
                             ).unionByName(invalid)
    employee = (valid.join(firsts.select("dni", F.col("f_emp").alias("line_no")), ["dni", "line_no"], "inner")
                .select("dni", F.coalesce("is_manager", F.lit(True)).alias("is_manager")))
    admin = firsts.filter(F.col("f_admin").isNotNull()).select("dni")
    provider = firsts.filter(F.col("f_prov").isNotNull()).select("dni")
    first_lines = roster.groupBy("dni").agg(F.min("line_no").alias("first_line"))
    return People(outcomes, person.drop("c_line"), employee, admin, provider, first_lines).materialized()


def validate_hq_roles(roster: DataFrame, branches: DataFrame, hq_name: str = rules.HQ_NAME) -> DataFrame:
    """Every admin or provider roster line must name the head-office branch."""
    hq = hq_branch_id(branches, hq_name)
    lines = roster.filter(F.col("role").isin(rules.ROLE_ADMIN, rules.ROLE_PROVIDER)).select(
        "line_no", "dni", "role", integer_ref(F.col("branch_ref")).alias("branch"))
    ok = F.coalesce(F.col("branch") == hq, F.lit(False))
    return lines.select("*", F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("verdict"),
                        F.when(ok, F.lit(None)).when(F.lit(hq).isNull(), F.lit("no_hq"))
                        .otherwise(F.lit("not_hq")).alias("reason"))


def role_flags(people: People) -> DataFrame:
    """``(dni, branch_id, active, is_employee, is_manager, is_admin, is_provider)`` per stored person."""
    p = people.person.select("dni", "branch_id", "active")
    e = people.employee.select("dni", F.lit(True).alias("is_employee"), "is_manager")
    a = people.admin.select("dni", F.lit(True).alias("is_admin"))
    v = people.provider.select("dni", F.lit(True).alias("is_provider"))
    out = p.join(e, "dni", "left").join(a, "dni", "left").join(v, "dni", "left")
    return out.select("dni", "branch_id", "active",
                      F.coalesce("is_employee", F.lit(False)).alias("is_employee"),
                      F.coalesce("is_manager", F.lit(False)).alias("is_manager"),
                      F.coalesce("is_admin", F.lit(False)).alias("is_admin"),
                      F.coalesce("is_provider", F.lit(False)).alias("is_provider"))


def validate_branch_transfers(roster: DataFrame, people: People, branches: DataFrame,
                              hq_name: str = rules.HQ_NAME) -> DataFrame:
    """Later roster lines that move a stored person to another branch; admins and providers only to HQ."""
    hq = hq_branch_id(accepted_branches(branches), hq_name)
    flags = role_flags(people)
    created = people.outcomes.filter(F.col("outcome") == "loaded").groupBy("dni").agg(
        F.min("line_no").alias("c_line"))
    moves = (roster.select("line_no", "dni", integer_ref(F.col("branch_ref")).alias("new_branch"))
             .join(created, "dni", "inner").filter(F.col("line_no") > F.col("c_line"))
             .join(flags.select("dni", F.col("branch_id").alias("old_branch"), "is_admin", "is_provider"), "dni")
             .filter(F.col("new_branch").isNotNull() & (F.col("new_branch") != F.col("old_branch"))))
    reported = F.when(F.col("is_admin"), F.lit("admin")).when(F.col("is_provider"), F.lit("provider"))
    bad = reported.isNotNull() & ~F.coalesce(F.col("new_branch") == hq, F.lit(False))
    return moves.select("line_no", "dni", "old_branch", "new_branch", reported.alias("role_reported"),
                        F.when(bad, F.lit("rejected")).otherwise(F.lit("ok")).alias("verdict"),
                        F.when(bad, F.lit("hq_only")).alias("reason"))


def people_role_conflicts(people: People) -> DataFrame:
    flags = role_flags(people)
    roles = F.array_compact(F.array(F.when(F.col("is_admin"), F.lit("admin")),
                                    F.when(F.col("is_employee"), F.lit("employee")),
                                    F.when(F.col("is_provider"), F.lit("provider"))))
    return (flags.withColumn("roles", roles).filter(F.size("roles") >= 2)
            .join(people.first_lines, "dni", "left")
            .select("dni", "roles", "branch_id", "first_line"))


def validate_order_roles(headers: DataFrame, people: People) -> DataFrame:
    """Issuer must be an active manager of the order's branch; admin, if set, an active admin."""
    flags = role_flags(people)
    iss = flags.select(F.col("dni").alias("_i"), F.col("branch_id").alias("_ib"),
                       (F.col("active") & F.col("is_employee") & F.col("is_manager")).alias("_iok"))
    adm = flags.select(F.col("dni").alias("_a"), (F.col("active") & F.col("is_admin")).alias("_aok"))
    j = (headers.join(iss, F.col("issuer_dni") == F.col("_i"), "left")
         .join(adm, F.col("admin_dni") == F.col("_a"), "left"))
    issuer_bad = F.col("issuer_dni").isNotNull() & ~F.coalesce(
        F.col("_iok") & (F.col("_ib") == F.col("branch_id")), F.lit(False))
    admin_bad = F.col("admin_dni").isNotNull() & ~F.coalesce(F.col("_aok"), F.lit(False))
    reason = F.when(issuer_bad, F.lit("issuer_not_manager")).when(admin_bad, F.lit("admin_not_active"))
    return j.select("order_id", F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("verdict"),
                    reason.alias("reason"))


def open_orders_with_inactive_staff(headers: DataFrame, people: People) -> DataFrame:
    flags = role_flags(people)
    emp = flags.select(F.col("dni").alias("_i"), (F.col("active") & F.col("is_employee")).alias("_iok"))
    adm = flags.select(F.col("dni").alias("_a"), (F.col("active") & F.col("is_admin")).alias("_aok"))
    open_ = headers.filter(F.col("state").isin(rules.ISSUED, rules.APPROVED, rules.PREPARED))
    j = (open_.join(emp, F.col("issuer_dni") == F.col("_i"), "left")
         .join(adm, F.col("admin_dni") == F.col("_a"), "left"))
    issuer_ok = F.coalesce(F.col("_iok"), F.lit(False))
    admin_ok = F.col("admin_dni").isNull() | F.coalesce(F.col("_aok"), F.lit(False))
    return (j.select("order_id", "state", "branch_id", issuer_ok.alias("issuer_ok"), admin_ok.alias("admin_ok"))
            .filter(~F.col("issuer_ok") | ~F.col("admin_ok")))


def ensure_default_provider(people: People, placeholder: str = rules.DEFAULT_PROVIDER_DNI) -> DataFrame:
    """One row: the smallest provider dni, or the placeholder that ``with_default_provider`` adds."""
    smallest = people.provider.select(F.min("dni").alias("m"))
    return smallest.select(F.coalesce("m", F.lit(placeholder)).alias("provider_dni"),
                           F.col("m").isNull().alias("created"))


def with_default_provider(people: People, branches: DataFrame, hq_name: str = rules.HQ_NAME,
                          placeholder: str = rules.DEFAULT_PROVIDER_DNI,
                          name: str = rules.DEFAULT_PROVIDER_NAME) -> People:
    """People with the placeholder provider added (at HQ) when the provider table is empty."""
    hq = hq_branch_id(accepted_branches(branches), hq_name)
    need = people.provider.select(F.count(F.lit(1)).alias("n")).filter(F.col("n") == 0)
    ph_person = need.select(F.lit(placeholder).alias("dni"), F.lit(name).alias("name"),
                            F.lit(None).cast("date").alias("birth_date"), F.lit(None).cast("string").alias("mail"),
                            F.lit(hq).cast("long").alias("branch_id"), F.lit(True).alias("active"))
    ph_person = ph_person.join(people.person.select("dni"), "dni", "left_anti")
    person = people.person.unionByName(ph_person)
    provider = people.provider.unionByName(need.select(F.lit(placeholder).alias("dni")))
    return People(people.outcomes, person, people.employee, people.admin, provider, people.first_lines)
