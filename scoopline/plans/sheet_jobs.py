"""Named sheet-cleaning jobs over a folder of input tables: ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog
from ..session import cut_lineage, fresh_path
from ..sources import sheets
from ..sources.tables_io import save_tables
from ..tables import Inputs
from . import cleaning


def _pipeline(spark: SparkSession, folder: str, sheet_files: DataFrame | None = None) -> cleaning.SheetCleaning:
    t = Inputs(spark, folder)
    return cleaning.SheetCleaning(t.sheet_files if sheet_files is None else sheet_files,
                                  t.catalog_products, t.name_aliases, t.section_rules)


def scan_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.scan_sheet_files(Inputs(spark, folder).sheet_files)


def detect_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.detect_delimiters(Inputs(spark, folder).sheet_files)


def scan_cell_grid(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.scan_cell_grid(Inputs(spark, folder).sheet_files)


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.quarantine_bad_files(Inputs(spark, folder).sheet_files)


def detect_sheet_dates(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.detect_sheet_dates(Inputs(spark, folder).sheet_files)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return p.cells.select("source", "row_idx", "col_idx", "cell", "match")


def parse_quantities(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return p.cells.select("source", "row_idx", "col_idx", "cell", "qty")


def label_sections(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return p.cells.filter(F.col("label").isNotNull()).select("source", "row_idx", "col_idx", "label")


def fill_section_context(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return p.sectioned.select("source", "row_idx", "col_idx", "section")


def build_catalog_index(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).index


def match_exact_alias(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return catalog.match_exact_alias(p.token_table(), p.name_aliases, p.index)


def match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    exact = catalog.match_exact_alias(p.token_table(), p.name_aliases, p.index)
    return catalog.match_fuzzy(exact.filter(F.col("key").isNull()), p.index, p.cutoff)


def fuzzy_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runner-up and margin of every fuzzy match, to review risky ones before they reach orders."""
    p = _pipeline(spark, folder)
    exact = cut_lineage(catalog.match_exact_alias(p.token_table(), p.name_aliases, p.index), "exact-matches")
    return catalog.fuzzy_match_audit(exact.filter(F.col("key").isNull()), cut_lineage(p.index, "catalog-index"), p.cutoff)


def match_in_section(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return p.matched.filter(F.col("key").isNotNull()).select("source", "row_idx", "col_idx", "key", "method")


def extract_row_records(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).records.select("source", "row_idx", "col_idx", "key", "width")


def extract_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).records.select("source", "row_idx", "col_idx", "key", "pozo", "salon",
                                                   "mandar")


def sum_product_measures(spark: SparkSession, folder: str) -> DataFrame:
    return _pipeline(spark, folder).sums


def clean_sheets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean all sheets; write a CSV per readable sheet, the unreadable ones with reasons, and the number of both."""
    p = _pipeline(spark, folder)
    target = out_dir or fresh_path(spark, "cleaned")
    p.clean = cut_lineage(p.clean, "clean-rows")
    written = cleaning.write_clean_sheets(p.clean, p.readable_sources, f"{target}/files")
    readable = F.col("p.reason").isNull()
    counts = p.parsed.agg(F.count_if(readable).alias("processed"), F.count_if(~readable).alias("failed"))
    save_tables({"lines": written, "unreadable": p.unreadable, "counts": counts}, target)
    return p.clean


def stock_used_between_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """What each branch used of each product between one order sheet and its next."""
    return cleaning.stock_used_between_sheets(_pipeline(spark, folder).clean, Inputs(spark, folder).branches)


def suggest_send_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each product to send each branch now, beside what it asked for."""
    return cleaning.suggest_send_amounts(_pipeline(spark, folder).clean, Inputs(spark, folder).branches)


def clean_one_sheet(spark: SparkSession, folder: str, source: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Clean one named upload (default: the smallest source name).

    Raises ``ValueError`` when the source is absent or unreadable; with
    ``out_dir`` its clean CSV is written there too.
    """
    t = Inputs(spark, folder)
    files = t.sheet_files
    if source is None:
        source = files.select(F.min("source")).first()[0]
    one = files.filter(F.col("source") == source)
    verdict = sheets.quarantine_bad_files(one).collect()
    if one.limit(1).count() == 0:
        raise ValueError(f"sheet {source!r} not found")
    if verdict:
        raise ValueError(f"sheet {source!r} cannot be read: {verdict[0]['reason']}")
    p = _pipeline(spark, folder, one)
    if out_dir:
        cut_lineage(cleaning.write_clean_sheets(p.clean, p.readable_sources, out_dir))
    return p.clean


def sort_clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    clean = _pipeline(spark, folder).clean
    return cleaning.sort_clean_rows(clean).select("source", F.col("row_number").cast("int"), "product_id",
                                                  "product", "family", "category")


def write_clean_sheets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    p = _pipeline(spark, folder)
    target = out_dir or fresh_path(spark, "clean-sheets")
    return cut_lineage(cleaning.write_clean_sheets(p.clean, p.readable_sources, target))


def audit_missing_by_id(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return cleaning.audit_missing_by_id(p.readable_sources, p.catalog_products, p.clean)


def audit_missing_by_name(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return cleaning.audit_missing_by_name(p.readable_sources, p.catalog_products, p.clean)


def unmatched_sheet_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.unmatched_sheet_tokens(_pipeline(spark, folder).matched)


def sheet_send_totals(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.sheet_send_totals(_pipeline(spark, folder).clean)


def catalog_coverage_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    p = _pipeline(spark, folder)
    return cleaning.catalog_coverage_by_branch(p.readable_sources, p.clean, p.index,
                                               Inputs(spark, folder).branches)
