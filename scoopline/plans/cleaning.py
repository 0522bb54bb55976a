"""End-to-end cleaning of raw order sheets into dated clean rows.

``SheetCleaning`` wires the steps lazily; each property is a DataFrame that
later steps reuse inside one plan:

uploads -> cells -> match form, quantities, headings -> section context ->
token resolution (section rule, exact alias, fuzzy) -> per-row records and
measures -> per-sheet sums -> clean rows with the sheet date.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.text import match_form
from ..operators import catalog, sheet_parse
from ..operators.master import branches_by_file_key
from ..operators.scans import exact_medians
from ..session import cut_lineage
from ..sources import sheets
from ..sources.files import qualified

CLEAN_COLUMNS = ["source", "product_id", "product", "family", "category", "pozo", "salon", "mandar",
                 "sheet_date"]


class SheetCleaning:
    def __init__(self, sheet_files: DataFrame, catalog_products: DataFrame, name_aliases: DataFrame,
                 section_rules: DataFrame, cutoff: float = rules.FUZZY_CUTOFF):
        self.sheet_files = sheet_files
        self.catalog_products = catalog_products
        self.name_aliases = name_aliases
        self.section_rules = section_rules
        self.cutoff = cutoff

    @cached_property
    def index(self) -> DataFrame:
        return catalog.build_catalog_index(self.catalog_products, self.name_aliases)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every upload parsed once and stored: cells, dates and verdicts are all read from here."""
        return cut_lineage(sheets.parse_uploads(self.sheet_files), "parsed-sheets")

    @cached_property
    def cells(self) -> DataFrame:
        """Non-empty cells of readable sheets with match form, quantity and heading label.

        Written once to the shared checkpoint folder: token resolution and
        the per-row walk both read it, and the match form is costly.
        """
        return cut_lineage(sheet_parse.cell_forms(sheets.sheet_cells(self.parsed)), "sheet-cells")

    @cached_property
    def sectioned(self) -> DataFrame:
        return sheet_parse.fill_section_context(self.cells)

    @cached_property
    def matched(self) -> DataFrame:
        return sheet_parse.match_cells(self.sectioned, self.section_rules, self.name_aliases,
                                       self.index, self.cutoff)

    @cached_property
    def records(self) -> DataFrame:
        return sheet_parse.row_records(self.matched)

    @cached_property
    def sums(self) -> DataFrame:
        return sheet_parse.sum_product_measures(self.records, self.index)

    @cached_property
    def dates(self) -> DataFrame:
        return self.parsed.select("source", "sheet_date")

    @cached_property
    def clean(self) -> DataFrame:
        """One row per readable sheet and catalog row mentioned on it."""
        return self.sums.join(self.dates, "source", "left").select(*CLEAN_COLUMNS)

    @cached_property
    def readable_sources(self) -> DataFrame:
        return sheets.readable_sources(self.parsed)

    @cached_property
    def unreadable(self) -> DataFrame:
        return sheets.unreadable_sheets(self.parsed)

    def token_table(self) -> DataFrame:
        """Distinct match forms of the non-empty cells."""
        return self.cells.select(F.col("match").alias("token")).filter(F.col("token") != "").distinct()


def sort_clean_rows(clean: DataFrame) -> DataFrame:
    """Position of each clean row within its sheet, by category, family, product (code point order)."""
    w = Window.partitionBy("source").orderBy("category", "family", "product", "product_id")
    return clean.withColumn("row_number", F.row_number().over(w))


def name_form(col) -> F.Column:
    """Match form without the U+FFFD repair and without aliases, for audits."""
    return match_form(col, repair=False)


def catalog_lines(catalog_products: DataFrame) -> DataFrame:
    return catalog_products.select("line_no", F.trim(F.coalesce("id_text", F.lit(""))).alias("product_id"),
                                   "name")


def _missing_lines(sources: DataFrame, lines: DataFrame, present: DataFrame, block: int = 256) -> DataFrame:
    """Catalog lines whose ``key`` is not among a sheet's keys, with ``n_missing`` per sheet.

    Both sides are dealt into blocks by a hash of the key. A sheet meets the
    catalog block by block, each time with the keys that it has of that block,
    so neither the catalog nor a sheet's rows come together in one value.
    """
    blocks = lines.select(F.greatest(F.ceil(F.count(F.lit(1)) / block), F.lit(1)).cast("int")).scalar()
    at = F.pmod(F.hash("key"), blocks).alias("block")
    dealt = lines.select("*", at).groupBy("block").agg(F.collect_list(F.struct("key", *[c for c in lines.columns if c != "key"])).alias("lines"))
    have = present.select("source", "key", at).groupBy("source", "block").agg(F.collect_set("key").alias("have"))
    pairs = (sources.select("source", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
             .join(dealt, "block").join(have, ["source", "block"], "left"))
    missing = cut_lineage(pairs.select("source", F.filter("lines", lambda x: ~F.coalesce(
        F.array_contains("have", x["key"]), F.lit(False))).alias("lines")), "missing-lines")
    counts = missing.groupBy("source").agg(F.sum(F.size("lines")).alias("n_missing"))
    return missing.select("source", F.explode("lines").alias("l")).select("source", "l.*").join(counts, "source")


def audit_missing_by_id(sources: DataFrame, catalog_products: DataFrame, clean: DataFrame) -> DataFrame:
    """Catalog lines whose trimmed id is not among a sheet's clean product ids, with counts per sheet."""
    lines = catalog_lines(catalog_products).withColumnRenamed("product_id", "key")
    return _missing_lines(sources, lines, clean.select("source", F.col("product_id").alias("key"))).select(
        "source", "line_no", F.col("key").alias("product_id"), "name", "n_missing")


def audit_missing_by_name(sources: DataFrame, catalog_products: DataFrame, clean: DataFrame) -> DataFrame:
    """Catalog lines whose name form is not the name form of any product on the sheet."""
    lines = catalog_products.select("line_no", "name", name_form(F.col("name")).alias("key"))
    present = clean.select("source", name_form(F.col("product")).alias("key"))
    return _missing_lines(sources, lines, present).select("source", "line_no", "name", "n_missing")


def unmatched_sheet_tokens(matched: DataFrame, product_columns=(0, 4, 8), header_rows: int = 2) -> DataFrame:
    """Product-column texts that no rule matched, with counts and an example sheet."""
    cand = matched.filter(F.col("col_idx").isin(*product_columns) & (F.col("row_idx") >= header_rows)
                          & F.col("label").isNull() & F.col("key").isNull() & (F.col("match") != ""))
    return cand.groupBy(F.col("match").alias("token")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.count_distinct("source").alias("n_sheets"),
        F.min("source").alias("example_source"))


def week_start(d) -> F.Column:
    """Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def sheet_send_totals(clean: DataFrame) -> DataFrame:
    dated = clean.filter(F.col("sheet_date").isNotNull()).withColumn(
        "week", week_start(F.to_date("sheet_date", "dd/MM/yyyy")))
    return dated.groupBy("product_id", "week").agg(
        F.sum("mandar").alias("mandar_total"),
        F.sum(F.col("pozo") + F.coalesce("salon", F.lit(0.0))).alias("stock_total"),
        F.count_distinct("source").alias("n_sheets"))


def branch_of_source(sources: DataFrame, branches: DataFrame) -> DataFrame:
    """Lowest branch id whose file key occurs in the lower-case source name, else null."""
    return sources.join(branches_by_file_key(sources, branches), "source", "left")


def catalog_coverage_by_branch(sources: DataFrame, clean: DataFrame, index: DataFrame,
                               branches: DataFrame) -> DataFrame:
    by_branch = branch_of_source(sources.select("source").distinct(), branches)
    sheets_per = by_branch.groupBy("branch_id").agg(F.count(F.lit(1)).alias("n_sheets"))
    requested = (clean.filter(F.col("mandar") > 0).join(by_branch, "source", "inner")
                 .groupBy("branch_id").agg(F.count_distinct("product_id").alias("n_products")))
    n_keys = index.select(F.count(F.lit(1))).scalar()
    return (sheets_per.join(requested, sheets_per["branch_id"].eqNullSafe(requested["branch_id"]), "left")
            .select(sheets_per["branch_id"], "n_sheets",
                    F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"))
            .withColumn("coverage", F.col("n_products") / n_keys))


def stock_steps(clean: DataFrame, branches: DataFrame) -> DataFrame:
    """Stock used per branch and product from each sheet to the next one that lists the product.

    Used is the stock counted on the earlier sheet, plus what it asked to be
    sent, less the stock counted now. Sheets follow each other by date, then
    by source. A negative value is a miscount or stock from elsewhere.
    """
    counted = (clean.filter(F.col("sheet_date").isNotNull() & F.col("salon").isNotNull())
               .groupBy("source", "product_id", F.to_date("sheet_date", "dd/MM/yyyy").alias("day"))
               .agg(F.sum(F.col("pozo") + F.col("salon")).alias("stock_now"), F.sum("mandar").alias("asked")))
    located = branch_of_source(counted.select("source").distinct(), branches).filter("branch_id is not null")
    order = Window.partitionBy("branch_id", "product_id").orderBy("day", "source")
    steps = counted.join(located, "source").select(
        "*", *(F.lag(c).over(order).alias(name) for c, name in (
            ("source", "prev_source"), ("day", "prev_day"), ("stock_now", "stock_before"), ("asked", "sent"))))
    return steps.filter("prev_source is not null").select(
        "branch_id", "product_id", "source", "prev_source", F.date_diff("day", "prev_day").alias("days"),
        "stock_before", "sent", "stock_now", (F.col("stock_before") + F.col("sent") - F.col("stock_now")).alias("used"),
        "day", "asked")


def stock_used_between_sheets(clean: DataFrame, branches: DataFrame) -> DataFrame:
    """What each branch used of each product from one sheet to the next; see ``stock_steps``."""
    return stock_steps(clean, branches).drop("day", "asked")


def suggest_send_amounts(clean: DataFrame, branches: DataFrame) -> DataFrame:
    """Amount to send now per branch and product, so that the stock lasts until the next sheet.

    It is the median use per day times the median number of days between
    sheets, less the stock on the last sheet, and at least 0. Null where all
    sheets are of one day. ``asked`` is what the last sheet asks for.
    """
    pair = ["branch_id", "product_id"]
    steps = cut_lineage(stock_steps(clean, branches), "stock-steps")
    usual = exact_medians(steps.filter("days > 0").select(
        *pair, (F.col("used") / F.col("days")).alias("use_per_day"), F.col("days").cast("double").alias("gap_days")),
        pair, ["use_per_day", "gap_days"])
    last = steps.groupBy(*pair).agg(F.max_by(F.struct("source", "stock_now", "asked"), F.struct("day", "source")).alias("last"))
    need = F.col("use_per_day") * F.col("gap_days") - F.col("stock_now")
    return last.select(*pair, "last.*").join(usual, pair, "left").select(
        *pair, "source", "stock_now", "asked", "use_per_day", "gap_days",
        F.when(need > 0, need).when(need.isNotNull(), 0.0).alias("suggested"))


# Columns of a written clean-sheet file, in order.
FILE_COLUMNS = ["product_id", "product", "family", "category", "pozo", "salon", "mandar", "sheet_date"]
WRITTEN_SCHEMA = ("source string, line_no int, product_id string, product string, family string, "
                  "category string, pozo double, salon double, mandar double, sheet_date string")


def clean_file_name(source: str, prefix: str = rules.CLEAN_FILE_PREFIX) -> str:
    stem = source[:-4] if source.lower().endswith(".csv") else source
    return f"{prefix}{stem}.csv"


def _fmt(v) -> str:
    return "" if v is None else repr(v) if isinstance(v, float) else str(v)


def write_clean_sheets(clean: DataFrame, sources: DataFrame, out_dir: str) -> DataFrame:
    """Write one UTF-8 CSV with a header per readable sheet, sorted by category, family, product.

    Each sheet's rows (at most one per catalog row) go to one task, which
    writes ``<out_dir>/<source>/pedidos_suc_<stem>.csv``; a rerun replaces the
    file with the same bytes. A task takes its sheets one after the other from
    sorted rows. ``out_dir`` may be on any store that pyarrow can write (local
    or shared disk, HDFS, S3, GCS, Azure). Returns one row per written data line.
    """
    root = qualified(clean.sparkSession, out_dir).rstrip("/").replace("s3a://", "s3://", 1)
    measures = {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("pozo", "salon", "mandar")}
    rows = (sources.select("source").distinct().join(clean.withColumns(measures), "source", "left")
            .select("source", *FILE_COLUMNS).repartition("source")
            .sortWithinPartitions("source", "category", "family", "product", "product_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(root)

        def save(source: str, lines: list[tuple]) -> None:
            folder = f"{base}/{source}"
            store.create_dir(folder, recursive=True)
            buf = io.StringIO()
            w = csv.writer(buf, lineterminator="\n")
            w.writerow(FILE_COLUMNS)
            w.writerows([_fmt(v) for v in line] for line in lines)
            with store.open_output_stream(f"{folder}/{clean_file_name(source)}") as out:
                out.write(buf.getvalue().encode())

        source, lines = None, []
        for batch in batches:
            line_no = []
            for name, *line in zip(*(column.to_pylist() for column in batch.columns)):
                if name != source:
                    if source is not None:
                        save(source, lines)
                    source, lines = name, []
                if line[0] is not None:  # a sheet without clean rows has one row without a product
                    lines.append(line)
                line_no.append(len(lines))
            names, columns = batch.schema.names, batch.columns
            yield pa.RecordBatch.from_arrays(
                [columns[0], pa.array(line_no, pa.int32()), *columns[1:]], [names[0], "line_no", *names[1:]]
            ).filter(batch.column("product_id").is_valid())
        if source is not None:
            save(source, lines)

    return rows.mapInArrow(write, WRITTEN_SCHEMA)
