"""Order-sheet parsing: headings, section context, product records and measures.

Input is the long form of the cell grid (one row per non-empty cell). The
plan keeps each sheet inside the partition that parsed it: the section
carry-down is a window per (source, column), records are folded per
(source, row), and both are clustered by ``source``, so after the one
shuffle that groups uploads by source no further exchange of cells is
needed as long as the token map is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from ..functions.quantities import quantity_of_match_form
from ..functions.text import match_form
from ..session import cut_lineage
from . import catalog


def section_label(match: Column, label_rules=rules.SECTION_LABEL_RULES) -> Column:
    """Section label of a heading cell from its match form, first rule wins; null otherwise."""
    out = None
    for label, kind, text in label_rules:
        if kind == "diet":
            cond = (match.contains("tacita") & match.contains(text)) | (match == text)
        else:
            cond = match.startswith(text)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def cell_forms(cells: DataFrame) -> DataFrame:
    """Add ``match`` (match form), ``qty`` (parsed quantity) and ``label`` (heading) to each cell."""
    m = cells.withColumn("match", match_form(F.col("cell")))
    return (m.withColumn("qty", quantity_of_match_form(F.col("match")))
            .withColumn("label", section_label(F.col("match"))))


def fill_section_context(cells: DataFrame) -> DataFrame:
    """Carry each heading's label down its own column, from the heading's row on."""
    w = (Window.partitionBy("source", "col_idx").orderBy("row_idx")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cells.withColumn("section", F.last("label", ignorenulls=True).over(w))


def is_narrow(category: Column, narrow=rules.NARROW_CATEGORIES) -> Column:
    return category.isin(*narrow)


def match_cells(cells: DataFrame, section_rules: DataFrame, aliases: DataFrame, index: DataFrame,
                cutoff: float = rules.FUZZY_CUTOFF) -> DataFrame:
    """Add ``key``, ``method`` and record ``width`` (3 narrow, 4 wide) to cells with a section.

    Keys are resolved once per distinct (section, match form) and joined back.
    The distinct pairs are stored, as each step of the matching reads them.
    """
    pairs = cut_lineage(cells.select("section", F.col("match").alias("token")).filter(F.col("token") != "").distinct(),
                        "sheet-tokens")
    resolved = catalog.resolve_tokens(pairs, section_rules, aliases, index, cutoff)
    cats = index.select(F.col("key").alias("_k"), F.col("category").alias("_cat"))
    resolved = (resolved.filter(F.col("key").isNotNull())
                .join(cats, F.col("key") == F.col("_k"), "left")
                .select("section", "token", "key", "method",
                        F.when(is_narrow(F.col("_cat")), F.lit(3)).otherwise(F.lit(4)).alias("width")))
    cond = (cells["section"].eqNullSafe(resolved["section"])) & (cells["match"] == resolved["token"])
    return (cells.join(resolved, cond, "left")
            .select(cells["*"], resolved["key"], resolved["method"], resolved["width"]))


def row_records(matched: DataFrame) -> DataFrame:
    """Walk each row left to right: a matched cell starts a record and consumes its measure cells.

    A record at column i covers i .. i+width-1; cells it covers cannot start
    another record. Measures: wide records read pozo, salon, mandar at i+1,
    i+2, i+3; narrow ones have pozo 0, salon null and mandar at i+2. A cell
    that is absent or does not parse counts 0.
    """
    per_row = (matched.groupBy("source", "row_idx")
               .agg(F.array_sort(F.collect_list(F.struct("col_idx", "key", "width", "qty"))).alias("cells")))
    init = F.struct(F.lit(0).alias("next_free"),
                    F.array().cast("array<struct<col_idx:int,key:string,width:int>>").alias("recs"))

    def step(acc, x):
        starts = x["key"].isNotNull() & (x["col_idx"] >= acc["next_free"])
        rec = F.struct(x["col_idx"].alias("col_idx"), x["key"].alias("key"), x["width"].alias("width"))
        return F.struct(
            F.when(starts, x["col_idx"] + x["width"]).otherwise(acc["next_free"]).alias("next_free"),
            F.when(starts, F.array_append(acc["recs"], rec)).otherwise(acc["recs"]).alias("recs"))

    folded = per_row.select(
        "source", "row_idx",
        F.map_from_entries(F.transform("cells", lambda x: F.struct(x["col_idx"], x["qty"]))).alias("q"),
        F.aggregate("cells", init, step)["recs"].alias("recs"))
    recs = folded.select("source", "row_idx", "q", F.explode("recs").alias("r"))

    def q(offset: int) -> Column:
        return F.coalesce(F.try_element_at(F.col("q"), F.col("r.col_idx") + offset), F.lit(0.0))

    narrow = F.col("r.width") == 3
    return recs.select(
        "source", "row_idx", F.col("r.col_idx").alias("col_idx"), F.col("r.key").alias("key"),
        F.col("r.width").alias("width"),
        F.when(narrow, F.lit(0.0)).otherwise(q(1)).alias("pozo"),
        F.when(narrow, F.lit(None).cast("double")).otherwise(q(2)).alias("salon"),
        F.when(narrow, q(2)).otherwise(q(3)).alias("mandar"))


def sum_product_measures(records: DataFrame, index: DataFrame) -> DataFrame:
    """Sum the measures of repeated mentions of a catalog row within a sheet."""
    cat = index.select(F.col("key").alias("_k"), "product_id", "product", "family", "category")
    joined = records.join(cat, F.col("key") == F.col("_k"), "inner")
    return (joined.groupBy("source", "product_id", "product", "family", "category")
            .agg(F.sum("pozo").alias("pozo"), F.sum(F.coalesce("salon", F.lit(0.0))).alias("salon"),
                 F.sum("mandar").alias("mandar"), F.count(F.lit(1)).alias("n_mentions"))
            .withColumn("salon", F.when(is_narrow(F.col("category")), F.lit(None).cast("double"))
                        .otherwise(F.col("salon"))))
