"""Matching sheet text to the product catalog.

Matching runs on distinct tokens, not on cells: every sheet repeats the same
product names, so the distinct vocabulary is far smaller than the cells and
the result joins back by token. Rule tables (aliases, section rewrites) and
the catalog are master data of bounded size; Spark broadcasts them when its
size estimate allows and shuffles otherwise.

* ``build_catalog_index``: one catalog row per aliased match-form name, the
  last catalog line winning.
* ``match_exact_alias``: token -> one alias hop -> catalog key.
* ``match_fuzzy``: best catalog key by Ratcliff/Obershelp similarity at or
  above a cutoff. Candidates are paired by an equi-join on unchanged parts,
  then pruned by length and a bounded native edit distance; all are lossless,
  since ratio >= c implies 2*min(a,b) >= c*(a+b) and
  levenshtein <= (1-c)*(a+b). Only survivors are scored in Python.
* ``match_in_section``: section rewrite rules first, then exact, then fuzzy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.similarity import closest_other, similarity
from ..functions.text import match_form
from ..session import cut_lineage


def _alias_once(df: DataFrame, col: str, aliases: DataFrame, out: str) -> DataFrame:
    a = aliases.select(F.col("alias").alias("_alias"), F.col("target").alias("_target"))
    return (df.join(a, F.col(col) == F.col("_alias"), "left")
            .withColumn(out, F.coalesce(F.col("_target"), F.col(col)))
            .drop("_alias", "_target"))


def build_catalog_index(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Catalog keyed by the aliased match form of each name; the greatest line_no wins."""
    rows = catalog.select(
        "line_no",
        match_form(F.col("name")).alias("_m"),
        F.trim(F.coalesce("id_text", F.lit(""))).alias("product_id"),
        F.trim(F.coalesce("name", F.lit(""))).alias("product"),
        F.trim(F.coalesce("family", F.lit(""))).alias("family"),
        match_form(F.col("category")).alias("category"))
    keyed = _alias_once(rows, "_m", aliases, "key")
    best = keyed.groupBy("key").agg(
        F.max(F.struct("line_no", "product_id", "product", "family", "category")).alias("w"))
    return best.select("key", "w.line_no", "w.product_id", "w.product", "w.family", "w.category")


def match_exact_alias(tokens: DataFrame, aliases: DataFrame, index: DataFrame) -> DataFrame:
    """``(token, aliased, key)`` for distinct non-empty tokens; key null when not a catalog key."""
    t = tokens.select("token").filter(F.col("token") != "").distinct()
    aliased = _alias_once(t, "token", aliases, "aliased")
    keys = index.select(F.col("key").alias("_k")).filter(F.col("_k") != "")
    return (aliased.join(keys, F.col("aliased") == F.col("_k"), "left")
            .select("token", "aliased", F.col("_k").alias("key")))


def _pieces(text: str, cutoff: float) -> Column:
    """Cut a key into so many parts that any text similar enough holds one of them unchanged.

    Texts at ``cutoff`` differ by at most ``2 * (1 / cutoff - 1)`` inserted or
    deleted characters per character of the key, and each of them can spoil
    only one part.
    """
    size, parts = f"length({text})", f"(cast(length({text}) * {2 * (1 / cutoff - 1)} + 1e-9 as int) + 1)"
    return F.expr(f"""transform(sequence(0, {parts} - 1), i -> substring({text}, cast(i * {size} div {parts} as int) + 1,
        cast((i + 1) * {size} div {parts} - i * {size} div {parts} as int)))""")


def short_enough(texts: DataFrame, keys: DataFrame, cutoff: float) -> DataFrame:
    """Rows whose ``text`` is not too long to be similar to the longest key; notes on sheets mostly are."""
    longest = keys.select(F.max(F.length("k"))).scalar()
    return texts.filter(cutoff * F.length("text") <= (2 - cutoff) * longest + 1e-9)


def match_fuzzy(misses: DataFrame, index: DataFrame, cutoff: float = rules.FUZZY_CUTOFF) -> DataFrame:
    """Best catalog key per (token, aliased) row whose ``aliased`` text has similarity >= ``cutoff`` to it.

    Ties go to the greatest key. Only texts that share a part of a key and
    have a fitting length are compared; see ``_pieces``.
    """
    c = float(cutoff)
    misses = misses.select("token", "aliased").filter(F.col("token") != "").distinct()
    keys = index.select(F.col("key").alias("k")).filter(F.col("k") != "").distinct()
    parts = keys.select("k", F.explode(F.array_distinct(_pieces("k", c))).alias("part"))
    widths = parts.select(F.collect_set(F.length("part"))).scalar()
    cuts = F.flatten(F.transform("widths", lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("text") - n + 1, F.lit(1))), lambda at: F.substring("text", at, n))))
    texts = misses.select(F.col("aliased").alias("text")).filter(F.col("text") != "").distinct()
    texts = (short_enough(texts, keys, c)
             .withColumn("widths", widths).select("text", F.explode(F.array_distinct(cuts)).alias("part")))
    both = F.length("k") + F.length("text")
    near = (texts.join(parts, "part")
            .filter(2 * F.least(F.length("k"), F.length("text")) >= c * both - 1e-9)
            .select("text", "k", F.floor((1 - c) * both + 1e-9).cast("int").alias("_bound")).distinct()
            .filter(F.expr("levenshtein(k, text, _bound)") >= 0))
    scored = near.withColumn("similarity", similarity(F.col("k"), F.col("text"))).filter(F.col("similarity") >= c)
    best = scored.groupBy("text").agg(F.max(F.struct("similarity", "k")).alias("b"))
    return misses.join(best, F.col("aliased") == F.col("text")).select(
        "token", F.col("b.k").alias("key"), F.col("b.similarity").alias("similarity"))


def fuzzy_match_audit(misses: DataFrame, index: DataFrame, cutoff: float = rules.FUZZY_CUTOFF,
                      block: int = 500) -> DataFrame:
    """For each fuzzy match, the next best key and how much less similar it is.

    Every matched text is compared with all keys, ``block`` keys at a time,
    so that no task needs the whole catalog.
    """
    matched = match_fuzzy(misses, index, cutoff).join(misses.select("token", "aliased").distinct(), "token")
    keys = index.select(F.col("key").alias("k")).filter(F.col("k") != "").distinct()
    n_blocks = keys.select(F.ceil(F.count(F.lit(1)) / block).cast("int")).scalar()
    blocks = (keys.groupBy(F.pmod(F.xxhash64("k"), n_blocks).cast("int").alias("block"))
              .agg(F.collect_list("k").alias("keys")))
    compared = (matched.select("aliased", "key").distinct()
                .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1))).join(blocks, "block")
                .withColumn("next", closest_other("aliased", "key", "keys")))
    following = compared.groupBy(F.col("aliased").alias("_a"), F.col("key").alias("_k")).agg(F.max("next").alias("next"))
    return matched.join(following, (F.col("aliased") == F.col("_a")) & (F.col("key") == F.col("_k")), "left").select(
        "token", "key", "similarity", F.col("next.key").alias("runner_up"),
        F.col("next.similarity").alias("runner_up_similarity"),
        (F.col("similarity") - F.col("next.similarity")).alias("margin"))


def token_matches(tokens: DataFrame, aliases: DataFrame, index: DataFrame,
                  cutoff: float = rules.FUZZY_CUTOFF) -> DataFrame:
    """``(token, aliased, exact_key, fuzzy_key)`` for distinct tokens: exact first, fuzzy for the misses."""
    exact = cut_lineage(match_exact_alias(tokens, aliases, index), "exact-matches")
    fuzzy = match_fuzzy(exact.filter(F.col("key").isNull()), index, cutoff)
    return (exact.join(fuzzy.select("token", F.col("key").alias("fuzzy_key")), "token", "left")
            .select("token", "aliased", F.col("key").alias("exact_key"), "fuzzy_key"))


def section_keys(combos: DataFrame, section_rules: DataFrame, index: DataFrame,
                 unaliased=rules.UNALIASED_SECTIONS) -> DataFrame:
    """First rewrite candidate that is a catalog key, per ``(section, token, aliased)``.

    A rule applies when its pattern matches the whole base text (the aliased
    token, or the token itself in ``unaliased`` sections); its replacement
    may use ``$1`` for the first group.
    """
    base = F.when(F.col("section").isin(*unaliased), F.col("token")).otherwise(F.col("aliased"))
    r = section_rules.select(F.col("section").alias("_s"), "priority",
                             F.concat(F.lit("^(?:"), F.col("pattern"), F.lit(")$")).alias("_p"),
                             "replacement")
    cand = (combos.withColumn("_base", base)
            .join(r, F.col("section") == F.col("_s"), "inner")
            .filter(F.expr("_base rlike _p"))
            .withColumn("_cand", F.expr("regexp_replace(_base, _p, replacement)")))
    keys = index.select(F.col("key").alias("_k")).filter(F.col("_k") != "")
    hits = cand.join(keys, F.col("_cand") == F.col("_k"), "inner")
    return (hits.groupBy("section", "token")
            .agg(F.min(F.struct("priority", "_cand")).alias("b"))
            .select("section", "token", F.col("b._cand").alias("section_key")))


def resolve_tokens(pairs: DataFrame, section_rules: DataFrame, aliases: DataFrame, index: DataFrame,
                   cutoff: float = rules.FUZZY_CUTOFF) -> DataFrame:
    """Key and method per distinct ``(section, token)``: section rule, else exact, else fuzzy."""
    pairs = pairs.select("section", "token").filter(F.col("token") != "").distinct()
    tm = cut_lineage(token_matches(pairs.select("token"), aliases, index, cutoff), "token-matches")
    combos = pairs.join(tm, "token", "inner")
    sk = section_keys(combos.filter(F.col("section").isNotNull()), section_rules, index)
    out = combos.join(sk, ["section", "token"], "left")
    return out.select(
        "section", "token",
        F.coalesce("section_key", "exact_key", "fuzzy_key").alias("key"),
        F.when(F.col("section_key").isNotNull(), F.lit("section"))
        .when(F.col("exact_key").isNotNull(), F.lit("exact"))
        .when(F.col("fuzzy_key").isNotNull(), F.lit("fuzzy")).alias("method"))
