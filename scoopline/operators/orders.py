"""Loading headed order files as orders: branch, staff, date, header and lines.

Per-file facts (branch value, date, counts) come from one aggregation by
source; branch and staff choices are joins against the branch list and the
people tables, with "lowest id wins" as an aggregation; order ids are dense
numbers in source order computed without a single-task window.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..session import cut_lineage
from .integrity import dense_ids
from .master import MasterData, branches_by_file_key
from .people import People, role_flags


def infer_branch(sources: DataFrame, summary: DataFrame, branches: DataFrame, people: People) -> DataFrame:
    """Branch per source by tiers: branch value, file name, fully staffed branch, lowest branch."""
    s = sources.select("source").distinct().join(summary.select("source", "branch_value"), "source", "left")
    b = branches.select("branch_id", F.lower("name").alias("_n"), F.lower("locality").alias("_l"))
    places = b.select("branch_id", F.explode(F.array("_n", "_l")).alias("_place"))
    t1 = (s.join(places, F.lower(F.col("branch_value")) == F.col("_place"))
          .groupBy("source").agg(F.min("branch_id").alias("_t1")))
    t2 = branches_by_file_key(s, branches).withColumnRenamed("branch_id", "_t2")
    f = role_flags(people)
    mgr = f.filter(F.col("active") & F.col("is_employee") & F.col("is_manager")).select("branch_id").distinct()
    adm = f.filter(F.col("active") & F.col("is_admin")).select("branch_id").distinct()
    t3 = branches.select("branch_id").join(mgr, "branch_id", "left_semi").join(adm, "branch_id", "left_semi") \
        .select(F.min("branch_id")).scalar()
    t4 = branches.select(F.min("branch_id")).scalar()
    j = s.join(t1, "source", "left").join(t2, "source", "left")
    branch = F.coalesce("_t1", "_t2", t3, t4)
    tier = (F.when(F.col("_t1").isNotNull(), 1).when(F.col("_t2").isNotNull(), 2)
            .when(t3.isNotNull(), 3).when(t4.isNotNull(), 4))
    return j.select("source", branch.cast("long").alias("branch_id"), tier.cast("int").alias("tier"))


def pick_order_staff(branch_of: DataFrame, people: People) -> DataFrame:
    """Issuer and admin per source: smallest dni of the first non-empty candidate set."""
    f = role_flags(people)
    mgr = (f.filter(F.col("active") & F.col("is_employee") & F.col("is_manager")).groupBy("branch_id")
           .agg(F.min("dni").alias("_mgr")))
    emp = (f.filter(F.col("active") & F.col("is_employee")).groupBy("branch_id").agg(F.min("dni").alias("_emp")))
    adm = (f.filter(F.col("active") & F.col("is_admin")).groupBy("branch_id").agg(F.min("dni").alias("_adm")))
    any_emp = f.filter(F.col("active") & F.col("is_employee")).select(F.min("dni")).scalar()
    any_adm = f.filter(F.col("active") & F.col("is_admin")).select(F.min("dni")).scalar()
    j = (branch_of.filter(F.col("branch_id").isNotNull())
         .join(mgr, "branch_id", "left").join(emp, "branch_id", "left").join(adm, "branch_id", "left"))
    return j.select(
        "source", "branch_id",
        F.coalesce("_mgr", "_emp", any_emp).alias("issuer_dni"),
        F.when(F.col("_mgr").isNotNull(), F.lit("branch_manager")).when(F.col("_emp").isNotNull(), F.lit("branch_employee"))
        .when(any_emp.isNotNull(), F.lit("any_employee")).alias("issuer_rule"),
        F.coalesce("_adm", any_adm).alias("admin_dni"),
        F.when(F.col("_adm").isNotNull(), F.lit("branch_admin")).when(any_adm.isNotNull(), F.lit("any_admin"))
        .alias("admin_rule"))


def order_outcomes(sources: DataFrame, summary: DataFrame, branch_of: DataFrame, staff: DataFrame,
                   people: People, as_of=rules.DEFAULT_AS_OF, first_id=1) -> DataFrame:
    """Per source: status (no_branch, no_staff, rejected_roles, loaded), order id and header values."""
    f = role_flags(people).select(F.col("dni").alias("_i"), F.col("branch_id").alias("_ib"),
                                  (F.col("active") & F.col("is_employee") & F.col("is_manager")).alias("_iok"))
    j = (sources.select("source").distinct().join(branch_of, "source", "left")
         .join(staff.select("source", "issuer_dni", "admin_dni"), "source", "left")
         .join(summary.select("source", "file_date"), "source", "left")
         .join(f, F.col("issuer_dni") == F.col("_i"), "left"))
    issuer_ok = F.coalesce(F.col("_iok") & (F.col("_ib") == F.col("branch_id")), F.lit(False))
    status = (F.when(F.col("branch_id").isNull(), F.lit("no_branch"))
              .when(F.col("issuer_dni").isNull() | F.col("admin_dni").isNull(), F.lit("no_staff"))
              .when(~issuer_ok, F.lit("rejected_roles")).otherwise(F.lit("loaded")))
    j = j.select("source", status.alias("status"), "branch_id", "issuer_dni",
                 F.coalesce("file_date", F.lit(as_of).cast("timestamp_ntz")).alias("issued_at"))
    loaded = dense_ids(j.filter(F.col("status") == "loaded").select("source"), ["source"], first_id, "order_id")
    return j.join(loaded, "source", "left").select(
        "source", "status", "order_id",
        F.when(F.col("status").isin("loaded", "rejected_roles", "no_staff"), F.col("branch_id")).alias("branch_id"),
        F.when(F.col("status").isin("loaded", "rejected_roles"), F.col("issuer_dni")).alias("issuer_dni"),
        F.when(F.col("status") == "loaded", F.col("issued_at")).alias("issued_at"))


def create_order_headers(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == "loaded").select(
        "order_id", "source", F.lit(rules.ISSUED).alias("state"), "issued_at", "branch_id", "issuer_dni",
        F.lit(None).cast("string").alias("admin_dni"))


def resolve_order_lines(lines: DataFrame, headers: DataFrame, md: MasterData) -> DataFrame:
    """Match kept lines of files with an order to products; status per match or unmatched line.

    A line matches product p when its trimmed category equals a category
    name exactly, p has that category, the lower-case trimmed product equals
    the lower-case product name, and the trimmed family is empty, unknown, or
    p's family. Two lines of one order on the same product are both
    ``duplicate_key``.
    """
    kept = (lines.filter("kept").join(headers.select("source", "order_id"), "source", "inner")
            .select("source", "line_no", "order_id", F.col("qty").alias("quantity"),
                    F.trim("category").alias("_cat"), F.lower(F.trim("product")).alias("_prod"),
                    F.trim("family").alias("_fam")))
    cats = md.categories.select(F.col("category_id").alias("_cid"), F.col("name").alias("_cat"))
    fams = md.families.select(F.col("family_id").alias("_fid"), F.col("name").alias("_fam"))
    prods = md.products.select("product_id", F.col("category_id").alias("_cid"), F.col("family_id").alias("_pfid"),
                               F.lower("name").alias("_prod"))
    j = kept.join(cats, "_cat", "left").join(fams, "_fam", "left")
    cand = j.filter(F.col("_cid").isNotNull()).join(prods, ["_cid", "_prod"], "inner").filter(
        F.col("_fid").isNull() | (F.col("_pfid") == F.col("_fid")))
    matched = cand.select("source", "line_no", "order_id", "product_id", "quantity")
    dup = (matched.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= 2).select("order_id", "product_id", F.lit(True).alias("_dup")))
    matched = matched.join(dup, ["order_id", "product_id"], "left").select(
        "source", "line_no", "order_id", "product_id", "quantity",
        F.when(F.col("_dup"), F.lit("duplicate_key")).otherwise(F.lit("loaded")).alias("status"))
    unmatched = j.join(matched.select("source", "line_no").distinct(), ["source", "line_no"], "left_anti").select(
        "source", "line_no", "order_id", F.lit(None).cast("bigint").alias("product_id"), "quantity",
        F.when(F.col("_cid").isNull(), F.lit("unknown_category")).otherwise(F.lit("no_product")).alias("status"))
    return matched.unionByName(unmatched)


MAX_QUANTITY = (1 << 31) - 1  # what the order line table holds
RECORD_COLUMNS = ["source", "line_no", "product", "category", "family", "branch", "date", "qty", "kept"]


class OrderLoad:
    """One issued order per loadable file, with its matched lines and a status per source.

    ``records`` has the columns ``RECORD_COLUMNS``; ``sources`` lists the files,
    those without records too. Each step is worked out when it is first asked
    for. Per-file decisions are small tables (one row per file); they are written
    once, so that later plans do not derive them again at every reference.
    """

    def __init__(self, records: DataFrame, sources: DataFrame, md: MasterData, people: People,
                 as_of=rules.DEFAULT_AS_OF, first_id: int = 1):
        self._records, self._sources = records, sources
        self.md, self.people, self.as_of, self.first_id = md, people, as_of, first_id

    @cached_property
    def records(self) -> DataFrame:
        return cut_lineage(self._records.select(*RECORD_COLUMNS), "order-records")

    @cached_property
    def sources(self) -> DataFrame:
        return cut_lineage(self._sources.select("source").distinct(), "order-sources")

    @cached_property
    def summary(self) -> DataFrame:
        return cut_lineage(summarize_with_sources(self.records, self.sources), "order-summary")

    @cached_property
    def branch_of(self) -> DataFrame:
        return cut_lineage(infer_branch(self.sources, self.summary, self.md.branches, self.people), "order-branch")

    @cached_property
    def staff(self) -> DataFrame:
        return cut_lineage(pick_order_staff(self.branch_of, self.people), "order-staff")

    @cached_property
    def outcomes(self) -> DataFrame:
        return cut_lineage(order_outcomes(self.sources, self.summary, self.branch_of, self.staff, self.people,
                                          self.as_of, self.first_id), "order-outcomes")

    @cached_property
    def headers(self) -> DataFrame:
        return create_order_headers(self.outcomes)

    @cached_property
    def line_status(self) -> DataFrame:
        found = resolve_order_lines(self.records, self.headers, self.md)
        too_large = (F.col("status") == "loaded") & (F.col("quantity") > MAX_QUANTITY)
        return cut_lineage(found.withColumn("status", F.when(too_large, "bad_quantity").otherwise(F.col("status"))),
                           "order-line-status")

    @cached_property
    def lines(self) -> DataFrame:
        return self.line_status.filter(F.col("status") == "loaded").select(
            "product_id", "order_id", F.col("quantity").cast("int").alias("quantity"))

    @cached_property
    def staged(self) -> DataFrame:
        """Lines with a quantity, of files that have an order."""
        return self.records.filter("kept").join(self.headers.select("source"), "source", "left_semi")

    @cached_property
    def result(self) -> DataFrame:
        n_lines = self.line_status.filter(F.col("status") == "loaded").groupBy("source").agg(
            F.count(F.lit(1)).alias("n_lines"))
        return self.outcomes.join(n_lines, "source", "left").select(
            "source", "status", "order_id", "branch_id", "issuer_dni", "issued_at",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"))


def summarize_with_sources(records: DataFrame, sources: DataFrame) -> DataFrame:
    """File summaries for every source, including files without data records."""
    from ..sources.order_files import summarize_order_files

    s = summarize_order_files(records)
    return sources.select("source").distinct().join(s, "source", "left").select(
        "source", "branch_value", "file_date", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"))


def rejected_lines(load: OrderLoad) -> DataFrame:
    """Each line of a loaded file that has a match or miss which is not stored, once, with the reason."""
    return (load.line_status.filter(F.col("status") != "loaded").groupBy("source", "line_no")
            .agg(F.min("status").alias("reason")))


def load_tables(load: OrderLoad) -> dict[str, DataFrame]:
    """What a load leaves behind: order tables, refused files and lines with the reason, and line counts."""
    counts = (load.staged.agg(F.count(F.lit(1)).alias("lines_staged"))
              .crossJoin(load.lines.agg(F.count(F.lit(1)).alias("lines_loaded"))))
    return {"order_header": load.headers, "order_line": load.lines,
            "rejected_files": load.outcomes.filter(F.col("status") != "loaded").select(
                "source", F.col("status").alias("reason")),
            "rejected_lines": rejected_lines(load), "line_counts": counts}
