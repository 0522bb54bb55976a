"""Master data: product master rows, category and family lists, branches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .integrity import dense_ids, first_wins
from .people import integer_ref, stored_branches, strip


def _blank_to_null(c):
    t = strip(c)
    return F.when(t != "", t)


def scan_master_csv(catalog: DataFrame) -> DataFrame:
    """Typed, trimmed product master rows; ``valid`` false with a reason for a bad id, name or category."""
    rows = catalog.select("line_no", integer_ref(F.col("id_text")).alias("product_id"),
                          _blank_to_null(F.col("name")).alias("name"),
                          _blank_to_null(F.col("family")).alias("family"),
                          _blank_to_null(F.col("category")).alias("category"))
    reason = (F.when(F.col("product_id").isNull(), F.lit("bad_id"))
              .when(F.col("name").isNull(), F.lit("missing_name"))
              .when(F.col("category").isNull(), F.lit("missing_category")))
    return rows.withColumn("valid", reason.isNull()).withColumn("reason", reason)


def group_ids(groups: DataFrame, kind: str) -> DataFrame:
    """Ids 1, 2, ... for the distinct trimmed names of one list, in order of first appearance.

    """
    names = (groups.filter((F.col("kind") == kind) & F.col("name").isNotNull())
             .select("line_no", F.trim("name").alias("name"))
             .groupBy("name").agg(F.min("line_no").alias("first_line")))
    return dense_ids(names, ["first_line", "name"]).select("id", "name", "first_line")


def resolve_product_keys(scanned: DataFrame, categories: DataFrame, families: DataFrame) -> DataFrame:
    """Category and family ids by exact name; status per product master row.

    ``rejected`` (unknown_category), ``duplicate_id`` and ``duplicate_name``
    (an earlier stored row with the same id, or the same name, category and
    non-null family), ``warned`` (unknown_family, stored without family),
    else ``loaded``. Only loaded and warned rows are stored.
    """
    v = scanned.filter("valid")
    cat = categories.select(F.col("id").alias("category_id"), F.col("name").alias("_cn"))
    fam = families.select(F.col("id").alias("family_id"), F.col("name").alias("_fn"))
    j = (v.join(cat, F.col("category") == F.col("_cn"), "left")
         .join(fam, F.col("family") == F.col("_fn"), "left").drop("_cn", "_fn"))
    ok = j.filter(F.col("category_id").isNotNull())
    judged = first_wins(ok.select("line_no", "product_id", "name", "category_id", "family_id"), "line_no",
                        [["product_id"], ["name", "category_id", "family_id"]])
    j = j.join(judged.select("line_no", "dup_key"), "line_no", "left")
    status = (F.when(F.col("category_id").isNull(), F.lit("rejected"))
              .when(F.col("dup_key") == 0, F.lit("duplicate_id"))
              .when(F.col("dup_key") == 1, F.lit("duplicate_name"))
              .when(F.col("family").isNotNull() & F.col("family_id").isNull(), F.lit("warned"))
              .otherwise(F.lit("loaded")))
    reason = F.when(status == "rejected", "unknown_category").when(status == "warned", "unknown_family")
    return j.select("line_no", "product_id", "category_id", "family_id", status.alias("status"),
                    reason.alias("reason"), "name")


@dataclass
class MasterData:
    categories: DataFrame
    families: DataFrame
    products: DataFrame
    product_status: DataFrame
    branches: DataFrame
    branch_rejects: DataFrame


def load_master_data(groups: DataFrame, catalog: DataFrame, branches: DataFrame) -> MasterData:
    cats = group_ids(groups, "category")
    fams = group_ids(groups, "family")
    status = resolve_product_keys(scan_master_csv(catalog), cats, fams)
    products = status.filter(F.col("status").isin("loaded", "warned")).select(
        "product_id", "name", "category_id", "family_id")
    b = cut_lineage(stored_branches(branches), "branches")
    return MasterData(cut_lineage(cats.select(F.col("id").alias("category_id"), "name"), "categories"),
                      cut_lineage(fams.select(F.col("id").alias("family_id"), "name"), "families"),
                      cut_lineage(products, "products"), cut_lineage(status, "product-status"),
                      b.filter(F.col("reason").isNull()).drop("reason"), b.filter(F.col("reason").isNotNull()))


def branches_by_file_key(sources: DataFrame, branches: DataFrame) -> DataFrame:
    """Lowest branch whose file key occurs in the lower-case source name; sources without one are left out.

    Every part of a name that is as long as some key is looked up by equality.
    """
    keys = branches.filter(F.col("file_key").isNotNull()).select("branch_id", F.col("file_key").alias("part"))
    lengths = keys.select(F.collect_set(F.length("part"))).scalar()
    names = sources.select("source", F.lower("source").alias("name"), F.explode(lengths).alias("size"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("name") - F.col("size") + 1, F.lit(1)))
    parts = F.transform(starts, lambda at: F.substring("name", at, F.col("size")))
    return (names.select("source", F.explode(F.array_distinct(parts)).alias("part")).join(keys, "part")
            .groupBy("source").agg(F.min("branch_id").alias("branch_id")))


def master_data_rows(md: MasterData) -> DataFrame:
    """``(kind, id, name)`` for every stored category, family, product and branch."""
    return (md.categories.select(F.lit("category").alias("kind"), F.col("category_id").alias("id"), "name")
            .unionByName(md.families.select(F.lit("family").alias("kind"), F.col("family_id").alias("id"), "name"))
            .unionByName(md.products.select(F.lit("product").alias("kind"), F.col("product_id").alias("id"), "name"))
            .unionByName(md.branches.select(F.lit("branch").alias("kind"), F.col("branch_id").alias("id"), "name")))
