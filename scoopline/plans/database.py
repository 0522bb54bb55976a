"""End-to-end database runs: sheets to orders, full rebuild, reload, resumable order load.

A run writes the eleven tables as snapshots in a ``TableStore`` folder,
parents before children, and keeps every rejected input row with its place
and reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules
from ..functions.quantities import truncated_number
from ..operators import lifecycle as lc
from ..operators import master as ms
from ..operators import orders as od
from ..operators import people as pp
from ..operators.integrity import dense_ids
from ..session import cut_lineage, fresh_path
from ..sources import order_files as of
from ..sources.files import exists
from ..sources.tables_io import TableStore, save_tables
from ..tables import DATABASE_SCHEMAS, Inputs
from . import cleaning


@dataclass
class SheetOrders:
    written: DataFrame
    clean: DataFrame
    load: od.OrderLoad


def people_with_provider(t: Inputs) -> pp.People:
    return pp.with_default_provider(pp.load_people_by_role(t.roster, t.branches), t.branches).materialized()


def clean_file_of(source: Column) -> Column:
    """Name of the clean file written for a sheet."""
    return F.concat(F.lit(rules.CLEAN_FILE_PREFIX), F.regexp_replace(source, "(?i)\\.csv$", ""), F.lit(".csv"))


def whole_units(lines: DataFrame) -> Column:
    """Stock and amount to send of a clean line, each cut to whole units; what is no number counts as 0."""
    def part(c: str) -> Column:
        return F.coalesce(truncated_number(lines[c].cast("string")), F.lit(0).cast("long"))

    return part("pozo") + part("salon") + part("mandar")


def clean_line_records(lines: DataFrame) -> DataFrame:
    """Numbered clean lines as records of an order file, the same as reading the written clean files."""
    def text(c: str) -> Column:
        return F.trim(F.coalesce(c, F.lit("")))

    records = lines.select(clean_file_of(F.col("source")).alias("source"), "line_no", text("product").alias("product"),
                           text("category").alias("category"), text("family").alias("family"),
                           F.lit("").alias("branch"), text("sheet_date").alias("date"), whole_units(lines).alias("qty"))
    return records.withColumn("kept", F.col("qty") > 0)


def file_records(order_files: DataFrame) -> DataFrame:
    return of.line_quantities(of.scan_aliased_orders(order_files))


def sheets_to_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> SheetOrders:
    """Write the clean file of every readable sheet, then load those files as order files.

    Writes the order tables, what was refused and why, and the counts of
    staged and loaded lines next to the clean files.
    """
    t = Inputs(spark, folder)
    target = out_dir or fresh_path(spark, "sheet-orders")
    p = cleaning.SheetCleaning(t.sheet_files, t.catalog_products, t.name_aliases, t.section_rules)
    written = cut_lineage(cleaning.write_clean_sheets(p.clean, p.readable_sources, f"{target}/files"), "clean-written")
    md = ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)
    load = od.OrderLoad(clean_line_records(written), p.readable_sources.select(clean_file_of(F.col("source")).alias("source")),
                        md, people_with_provider(t))
    save_tables(od.load_tables(load), target)
    return SheetOrders(written, p.clean, load)


def reconcile_sheet_orders(so: SheetOrders) -> DataFrame:
    """Per clean row: amount to send, staged and loaded quantity, and why they differ."""
    w = so.written.withColumn("source_file", clean_file_of(F.col("source")))
    staged = whole_units(w)
    st = so.load.line_status.select(F.col("source").alias("source_file"), "line_no", "product_id",
                                    F.col("status").alias("_st"), F.col("quantity").alias("_q"))
    per_line = st.groupBy("source_file", "line_no").agg(
        F.min(F.struct(F.when(F.col("_st") == "loaded", 0).otherwise(1).alias("k"), "_st", "_q")).alias("s"))
    files = so.load.result.select(F.col("source").alias("source_file"), F.col("status").alias("_fs"))
    j = w.join(files, "source_file", "left").join(per_line, ["source_file", "line_no"], "left")
    status = (F.when(F.coalesce(F.col("_fs"), F.lit("")) != "loaded", F.lit("no_order"))
              .when(staged <= 0, F.lit("not_staged"))
              .otherwise(F.coalesce(F.col("s._st"), F.lit("no_product"))))
    return j.select("source", "product_id", "product", "family", "category", "mandar",
                    staged.alias("staged_qty"),
                    F.when(F.col("s._st") == "loaded", F.col("s._q")).cast("long").alias("loaded_qty"),
                    status.alias("status"))


@dataclass
class Rebuild:
    """A database just built: its tables, the steps that led to them, and what they turned away."""

    store: TableStore
    sheets: cleaning.SheetCleaning
    md: ms.MasterData
    people: pp.People
    load: od.OrderLoad
    n_rejected: dict[str, int]


def rebuild_database(spark: SparkSession, folder: str, root: str | None = None,
                     as_of=rules.DEFAULT_AS_OF) -> Rebuild:
    """Reset the tables and load master data, people, a provider and all order files, in order.

    Sheets are cleaned and loaded together with the order files, under the
    names of their clean files. Next to the tables stand ``rejected`` (a table of
    places and reasons per database table), ``rejected_rows`` (one list for all inputs)
    and ``load_summary``.
    """
    t = Inputs(spark, folder)
    store = TableStore(spark, root or fresh_path(spark, "database"))
    store.reset()
    md = ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)
    people = people_with_provider(t)
    p = cleaning.SheetCleaning(t.sheet_files, t.catalog_products, t.name_aliases, t.section_rules)
    p.clean = cut_lineage(p.clean, "clean-rows")
    lines = cleaning.sort_clean_rows(p.clean).withColumnRenamed("row_number", "line_no")
    records = clean_line_records(lines).unionByName(file_records(t.order_files).select(*od.RECORD_COLUMNS))
    sources = p.readable_sources.select(clean_file_of(F.col("source")).alias("source")).union(
        t.order_files.select("source"))
    load = od.OrderLoad(records, sources, md, people, as_of)
    for name, table in (("category", md.categories), ("family", md.families), ("product", md.products),
                        ("branch", md.branches), ("person", people.person), ("employee", people.employee),
                        ("admin", people.admin), ("provider", people.provider), ("order_header", load.headers),
                        ("order_line", load.lines)):
        store.overwrite(name, table)
    n_rejected = save_tables(_rejected_by_table(t, md, people, load), f"{store.root}/rejected")
    rb = Rebuild(store, p, md, people, load, n_rejected)
    save_tables({"rejected_rows": load_rejects(rb, t), "load_summary": summary(p, people, load, store.read("delivery"))},
                store.root)
    return rb


def _rejected_by_table(t: Inputs, md: ms.MasterData, people: pp.People, load: od.OrderLoad) -> dict[str, DataFrame]:
    """Place in the input and reason of every row turned away, per table that it was meant for."""
    def at_line(rows: DataFrame, place: str = "line_no") -> DataFrame:
        return rows.select(F.col(place).cast("long").alias("input_position"), "reason")

    def nameless(kind: str) -> DataFrame:
        return at_line(t.catalog_groups.filter((F.col("kind") == kind) & F.col("name").isNull())
                       .withColumn("reason", F.lit("name_not_null")))

    lines = _rejected_roster_lines(people).join(t.roster.select("line_no", "role"), "line_no", "left")
    files = load.result.filter(F.col("status") != "loaded")
    return {
        "branch": at_line(md.branch_rejects, "branch_id"),
        "category": nameless("category"), "family": nameless("family"),
        "product": at_line(ms.scan_master_csv(t.catalog_products).filter(~F.col("valid"))).unionByName(
            at_line(md.product_status.filter(F.col("status") == "rejected"))),
        "person": at_line(lines),
        "employee": at_line(lines.filter(F.col("role") == rules.ROLE_EMPLOYEE)),
        "admin": at_line(lines.filter(F.col("role") == rules.ROLE_ADMIN)),
        "provider": at_line(lines.filter(F.col("role") == rules.ROLE_PROVIDER)),
        "order_header": files.select(F.col("source").alias("input_position"), F.col("status").alias("reason")),
        "order_line": load.line_status.filter(F.col("status") != "loaded").select(
            F.concat_ws(":", "source", "line_no").alias("input_position"), F.col("status").alias("reason")),
        "delivery": t.spark.createDataFrame([], "input_position string, reason string"),
    }


def _rejected_roster_lines(people: pp.People) -> DataFrame:
    return people.outcomes.filter(F.col("outcome") == "rejected").select("line_no", "reason")


def load_rejects(rb: Rebuild, t: Inputs) -> DataFrame:
    """Every input row that a rebuild turned away: input table, file, line and reason.

    ``source`` names the file as uploaded, and is null for tables that are no
    files; ``line_no`` is null where a whole file was refused, and the branch id
    for branches. Stored rows with a warning, lines without a quantity and
    repeats that add nothing are no rejects.
    """
    def rows(table: str, found: DataFrame, line: str | None = None, source: Column | None = None) -> DataFrame:
        return found.select(F.lit(table).alias("input"), (F.lit(None) if source is None else source).cast("string")
                            .alias("source"), (F.col(line) if line else F.lit(None)).cast("long").alias("line_no"),
                            "reason")

    refused = F.col("status").isin("rejected", "duplicate_id", "duplicate_name")
    products = rb.md.product_status.filter(refused).select("line_no", F.coalesce("reason", "status").alias("reason"))
    # A file of the load is a sheet's clean file or an order file.
    names = rb.sheets.readable_sources.select(clean_file_of(F.col("source")).alias("source"),
                                              F.col("source").alias("sheet"), F.lit("sheet_files").alias("input"))
    names = names.unionByName(t.order_files.select("source", F.col("source").alias("sheet"),
                                                   F.lit("order_files").alias("input")))
    files = rb.load.outcomes.filter(F.col("status") != "loaded").select(
        "source", F.lit(None).cast("int").alias("line_no"), F.col("status").alias("reason"))
    loaded = files.unionByName(od.rejected_lines(rb.load)).join(names, "source").select(
        "input", F.col("sheet").alias("source"), F.col("line_no").cast("long"), "reason")
    return reduce(DataFrame.unionByName, [
        rows("branches", rb.md.branch_rejects, "branch_id"),
        rows("catalog_products", ms.scan_master_csv(t.catalog_products).filter(~F.col("valid")), "line_no"),
        rows("catalog_products", products, "line_no"), rows("roster", _rejected_roster_lines(rb.people), "line_no"),
        rows("sheet_files", rb.sheets.unreadable, source=F.col("source")), loaded])


def table_report(rb: Rebuild) -> DataFrame:
    """Rows stored and input rows rejected per table after a run."""
    rows = [(table, rb.store.rows(table), rb.n_rejected[table]) for table in DATABASE_SCHEMAS]
    return rb.store.spark.createDataFrame(rows, "table_name string, n_rows bigint, n_rejected bigint")


def reload_data_only(spark: SparkSession, folder: str) -> DataFrame:
    """Run every loader again over a loaded database without a reset; nothing may change.

    Rows whose key is stored already are skipped, and so are files that have
    an order. Returns rows per table and how many of them the second run added.
    """
    rb = rebuild_database(spark, folder)
    t = Inputs(spark, folder)
    md = ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)
    people = people_with_provider(t)
    pending = rb.load.sources.join(rb.load.headers, "source", "left_anti")
    again = od.OrderLoad(rb.load.records.join(pending, "source", "left_semi"), pending, md, people,
                         first_id=rb.store.rows("order_header") + 1)
    second = {"branch": (md.branches, ["branch_id"]), "category": (md.categories, ["name"]),
              "family": (md.families, ["name"]), "product": (md.products, ["product_id"]),
              "person": (people.person, ["dni"]), "employee": (people.employee, ["dni"]),
              "admin": (people.admin, ["dni"]), "provider": (people.provider, ["dni"]),
              "order_header": (again.headers, ["order_id"]), "order_line": (again.lines, ["order_id", "product_id"]),
              "delivery": (missing_deliveries(rb.store.read("order_header"), rb.store.read("delivery"), people),
                           ["order_id"])}
    added = {table: rb.store.append(table, batch.join(rb.store.read(table), key, "left_anti"))
             for table, (batch, key) in second.items()}
    rows = [(table, rb.store.rows(table), added[table]) for table in DATABASE_SCHEMAS]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_new bigint")


def missing_deliveries(headers: DataFrame, deliveries: DataFrame, people: pp.People) -> DataFrame:
    """Deliveries to add for orders that are delivered but have none."""
    found = lc.backfill_deliveries(headers, deliveries, people)
    return found.filter(F.col("verdict") == "backfilled").select(*lc.DELIVERY_KEY)


def resume_order_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load order files in runs that skip sources already committed, as after a stop part way.

    The ledger has one row per file with its order's header and lines, so both
    are committed together; a restart loads only sources missing from the
    ledger, numbering new orders after the largest stored id. The first run
    here stops after the first half of the sources (by code point); two more
    runs follow, the last of which finds nothing to do.
    """
    t = Inputs(spark, folder)
    md = ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)
    people = people_with_provider(t)
    records = cut_lineage(file_records(t.order_files), "resume-records")
    sources = cut_lineage(dense_ids(t.order_files.select("source").distinct(), ["source"], id_col="place"), "resume-sources")
    half = sources.select((F.max("place") / 2).cast("long")).scalar()
    root = root or fresh_path(spark, "resume")
    ledger_path = f"{root}/ledger"

    def run(files: DataFrame) -> None:
        done = _read_ledger(spark, ledger_path)
        todo = cut_lineage(files.select("source").join(done, "source", "left_anti"), "resume-todo")
        if todo.isEmpty():
            return
        first_id = (done.agg(F.max("order_id")).first()[0] or 0) + 1
        load = od.OrderLoad(records.join(todo, "source", "left_semi"), todo, md, people, first_id=first_id)
        lines = load.lines.groupBy("order_id").agg(F.collect_list(F.struct("product_id", "quantity")).alias("lines"))
        load.result.join(lines, "order_id", "left").write.mode("append").parquet(ledger_path)

    run(sources.filter(F.col("place") <= half))
    run(sources)
    run(sources)
    return _read_ledger(spark, ledger_path)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    schema = ("source string, status string, order_id bigint, branch_id bigint, issuer_dni string, "
              "issued_at timestamp_ntz, n_lines bigint")
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def summary(p: cleaning.SheetCleaning, people: pp.People, load: od.OrderLoad, deliveries: DataFrame) -> DataFrame:
    """One row per metric of a run: what was cleaned, loaded and rejected."""
    loaded = F.col("status") == "loaded"
    counted = [
        (p.readable_sources, "sheets_ok", None), (p.unreadable, "sheets_failed", None), (p.clean, "clean_rows", None),
        (people.outcomes, "people_loaded", F.col("outcome") == "loaded"),
        (people.outcomes, "people_rejected", F.col("outcome") == "rejected"),
        (load.outcomes, "orders_created", loaded), (load.outcomes, "orders_skipped", ~loaded),
        (load.staged, "lines_staged", None), (load.lines, "lines_loaded", None), (deliveries, "deliveries", None),
    ]
    return reduce(DataFrame.union, [
        table.agg(F.count(F.lit(1)) if rule is None else F.count_if(rule)).toDF("value")
        .select(F.lit(metric).alias("metric"), "value") for table, metric, rule in counted])


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of what a run over sheets, roster and order files cleans, loads and rejects."""
    t = Inputs(spark, folder)
    p = cleaning.SheetCleaning(t.sheet_files, t.catalog_products, t.name_aliases, t.section_rules)
    people = people_with_provider(t)
    md = ms.load_master_data(t.catalog_groups, t.catalog_products, t.branches)
    load = od.OrderLoad(file_records(t.order_files), t.order_files, md, people)
    none = spark.createDataFrame([], DATABASE_SCHEMAS["delivery"])
    return summary(p, people, load, missing_deliveries(load.headers, none, people))
