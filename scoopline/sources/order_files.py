"""Headed order files from other systems, read into one schema by header aliases.

Each file is UTF-8, comma separated, with one header record. A field takes
the leftmost header whose trimmed, lower-case text is one of its aliases;
when that exact header text occurs more than once, its rightmost column
holds the value. Cells are trimmed; a missing field or cell is the empty
string. Columns whose header is none of the aliases may carry quantities.
All of it is computed per file with array expressions; files are spread
over all task slots first, since each is one large row of CPU-heavy work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..functions.quantities import truncated_number
from ..session import spread
from .sheets import _field_pattern, decode_text, let, split_records

FIELDS = ("product", "category", "family", "branch", "quantity", "date", "employee", "admin")


def _unquote(raw: Column) -> Column:
    inner = F.replace(F.regexp_extract(raw, '^"((?:[^"]++|"")*+)"', 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(raw, '(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    return F.when(raw.startswith('"'), F.concat(inner, tail)).otherwise(raw)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_field_pattern(",")), 1),
                       _unquote)


def _column_of(header: Column, aliases) -> Column:
    """Index of the rightmost column whose raw header equals the leftmost alias header, else -1."""
    n = F.size(header)
    idx = F.sequence(F.lit(0), n - 1)
    lowered = F.transform(header, lambda h: F.lower(F.trim(h)))
    hits = F.filter(idx, lambda k: F.array_contains(F.array(*[F.lit(a) for a in aliases]), F.get(lowered, k)))

    def rightmost(first: Column) -> Column:
        same = F.filter(idx, lambda k: F.get(header, k) == F.get(header, first))
        return F.when(first.isNull(), F.lit(-1)).otherwise(F.array_max(same))

    return F.when(n > 0, let(F.get(hits, 0), rightmost)).otherwise(F.lit(-1))


def _extra_columns(header: Column, known) -> Column:
    """Columns that may carry quantities: one per distinct non-empty raw header that is no alias (rightmost)."""
    n = F.size(header)
    idx = F.sequence(F.lit(0), n - 1)
    known_arr = F.array(*[F.lit(a) for a in known])
    keep = F.filter(idx, lambda k: (F.get(header, k) != "")
                    & ~F.array_contains(known_arr, F.lower(F.trim(F.get(header, k))))
                    & ~F.exists(idx, lambda m: (m > k) & (F.get(header, m) == F.get(header, k))))
    return F.when(n > 0, keep).otherwise(F.array().cast("array<int>"))


def scan_aliased_orders(order_files: DataFrame, aliases=rules.ORDER_FILE_ALIASES) -> DataFrame:
    """One row per data record: ``source, line_no``, the aliased fields, ``has_quantity``, ``extra``.

    ``extra`` is the truncated sum of the numeric values of non-alias
    columns, used when the file has no quantity column.
    """
    alias_map = dict(aliases)
    known = [a for names in alias_map.values() for a in names]
    files = spread(order_files.select("source", "content"), "source").select(
        "source", split_records(decode_text(F.col("content"))).alias("recs"))
    files = files.select("source", F.transform("recs", _fields).alias("rows"))
    files = files.select("source", F.get(F.col("rows"), 0).alias("header"),
                         F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))).alias("data"))
    cols = {f: _column_of(F.coalesce("header", F.array().cast("array<string>")), alias_map[f])
            for f in FIELDS if f in alias_map}
    files = files.select("source", "data", *[c.alias(f"_c_{f}") for f, c in cols.items()],
                         _extra_columns(F.coalesce("header", F.array().cast("array<string>")), known).alias("_extra"))
    recs = files.select("source", *[f"_c_{f}" for f in cols], "_extra",
                        F.posexplode("data").alias("pos", "fields"))

    def value(f: str) -> Column:
        if f not in cols:
            return F.lit("")
        c = F.col(f"_c_{f}")
        return F.when(c < 0, F.lit("")).otherwise(F.trim(F.coalesce(F.get(F.col("fields"), c), F.lit(""))))

    extra = F.aggregate(F.col("_extra"), F.lit(0).cast("long"),
                        lambda acc, k: acc + F.coalesce(truncated_number(F.get(F.col("fields"), k)),
                                                        F.lit(0).cast("long")))
    return recs.select("source", (F.col("pos") + 1).cast("int").alias("line_no"),
                       *[value(f).alias(f) for f in FIELDS],
                       (F.col("_c_quantity") >= 0).alias("has_quantity"), extra.alias("extra"))


def line_quantities(records: DataFrame) -> DataFrame:
    """Whole-unit quantity per record: the quantity column, or the sum of the other numeric columns."""
    q = F.when(F.col("has_quantity"), F.coalesce(truncated_number(F.col("quantity")), F.lit(0).cast("long"))
               ).otherwise(F.col("extra"))
    return records.withColumn("qty", q.cast("long")).withColumn("kept", F.col("qty") > 0)


_TS_FORMATS = (
    ("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$", "ymdHMS"),
    ("^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "ymd"),
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "dmy"),
    ("^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$", "dmyHM"),
)


def _ts_by(v: Column, pattern: str, order: str, two_digit_year: bool = False) -> Column:
    parts = {ch: F.regexp_extract(v, pattern, i + 1).try_cast("int") for i, ch in enumerate(order)}
    y = parts["y"]
    if two_digit_year:
        y = F.when(y >= 69, y + 1900).otherwise(y + 2000)
    zero = F.lit(0)
    h, mi, s = parts.get("H", zero), parts.get("M", zero), parts.get("S", zero)
    ok = v.rlike(pattern) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok, F.try_make_timestamp_ntz(y, parts["m"], parts["d"], h, mi, s))


def parse_order_date(value: Column) -> Column:
    """Issue time of an order-file date by the first format that fits the whole trimmed value."""
    v = F.trim(value)
    return F.coalesce(*[_ts_by(v, p, o) for p, o in _TS_FORMATS])


def parse_file_date(value: Column) -> Column:
    """A file's first date value: d/M/yyyy, else d/M/yy (69-99 are 19yy), else yyyy-MM-dd."""
    v = F.trim(value)
    return F.coalesce(_ts_by(v, "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", "dmy"),
                      _ts_by(v, "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$", "dmy", two_digit_year=True),
                      _ts_by(v, "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", "ymd"))


def summarize_order_files(lines: DataFrame) -> DataFrame:
    """Per file: the single branch value if exactly one occurs, one issue date and record counts."""
    first_date = F.min(F.when(F.col("date") != "", F.struct("line_no", "date")))
    first_kept_parsed = F.min(F.when(F.col("kept") & parse_order_date(F.col("date")).isNotNull(),
                                     F.struct("line_no", parse_order_date(F.col("date")).alias("ts"))))
    agg = lines.groupBy("source").agg(
        F.count_distinct(F.when(F.col("branch") != "", F.col("branch"))).alias("_nb"),
        F.max(F.when(F.col("branch") != "", F.col("branch"))).alias("_b"),
        first_date.alias("_fd"), first_kept_parsed.alias("_fk"),
        F.count(F.lit(1)).alias("n_records"), F.count_if("kept").alias("n_kept"))
    return agg.select("source", F.when(F.col("_nb") == 1, F.col("_b")).alias("branch_value"),
                      F.coalesce(parse_file_date(F.col("_fd.date")), F.col("_fk.ts")).alias("file_date"),
                      "n_records", "n_kept")
