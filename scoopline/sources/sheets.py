"""Raw order-sheet uploads: decoding, delimiter choice, cell grid, quarantine, dates.

An upload is one row ``(source, received_at, content)``; a folder of CSV files
read with ``spark.read.format("binaryFile")`` has the same shape (see
``read_sheet_folder``). Every step is a native column expression over the
file's text, so the work is spread by file over the cluster; no file is
parsed on the driver.

CSV rules: records end at LF, CRLF or CR outside double quotes; entirely
empty lines are skipped; a quoted field keeps delimiters and line breaks and
a doubled quote stands for a quote; text after a closing quote is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..session import spread

# One record per match; the group is the record text.
_RECORD = '((?:[^"\\r\\n]++|"[^"]*+(?:"|$))*+)(?:\\r\\n|\\n|\\r|$)'
# Python's str.splitlines separators, for the physical lines of a sheet.
_PHYSICAL_LINE_BREAK = "\\r\\n|[\\n\\x0B\\x0C\\r\\x1C\\x1D\\x1E\\x{85}\\x{2028}\\x{2029}]"


def _field_pattern(delim: str) -> str:
    d = {"|": "\\|", "\t": "\\t"}.get(delim, delim)
    return f'("(?:[^"]++|"")*+"[^{d}]*+|[^{d}"][^{d}]*+|){d}'


def read_sheet_folder(spark, path: str, glob: str = "*.csv") -> DataFrame:
    """Read a folder of sheet files as ``(source, received_at, content)``; source is the file name."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return raw.select(F.element_at(F.split("path", "/"), -1).alias("source"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
                      "content")


def decode_text(content: Column) -> Column:
    """UTF-8 when the bytes are valid UTF-8, else Latin-1 (which never fails)."""
    return F.when(F.is_valid_utf8(content), F.decode(content, "UTF-8")).otherwise(
        F.decode(content, "ISO-8859-1"))


def distinct_uploads(sheet_files: DataFrame) -> DataFrame:
    """One upload per source: a repeated upload replaces the earlier one (latest ``received_at`` wins)."""
    return (spread(sheet_files.select("source", "received_at", "content"), "source").groupBy("source")
            .agg(F.max_by("content", F.struct("received_at", "content")).alias("content")))


def scan_sheet_files(sheet_files: DataFrame) -> DataFrame:
    """Decoded text per source, with the encoding used and the byte count."""
    up = distinct_uploads(sheet_files)
    return up.select(
        "source",
        F.when(F.is_valid_utf8("content"), F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        decode_text(F.col("content")).alias("text"),
        F.length("content").cast("long").alias("n_bytes"))


def split_records(text: Column) -> Column:
    """Array of the non-empty records of a text."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != F.lit(""))


def _outside_quotes(record: Column) -> Column:
    return F.regexp_replace(record, '"[^"]*+"', "")


def _delimiter_score(plains: Column, rank: int, delim: str) -> Column:
    """``(n_rec, cnt, -rank, delim)``: records sharing the modal nonzero count of ``delim``."""
    counts = F.array_sort(F.filter(
        F.transform(plains, lambda p: F.length(p) - F.length(F.replace(p, F.lit(delim), F.lit("")))),
        lambda c: c > 0))
    init = F.struct(F.lit(-1).alias("v"), F.lit(0).alias("run"), F.lit(0).alias("n"), F.lit(0).alias("best"))

    def step(acc, x):
        run = F.when(x == acc["v"], acc["run"] + 1).otherwise(F.lit(1))
        better = run >= acc["n"]
        return F.struct(x.alias("v"), run.alias("run"),
                        F.when(better, run).otherwise(acc["n"]).alias("n"),
                        F.when(better, x).otherwise(acc["best"]).alias("best"))

    return F.aggregate(counts, init, step, lambda mode: F.struct(
        mode["n"].alias("n_rec"), mode["best"].alias("cnt"), F.lit(-rank).alias("neg_rank"), F.lit(delim).alias("delim")))


def choose_delimiter(content: Column, sample_bytes: int = rules.DELIMITER_SAMPLE_BYTES,
                     candidates=rules.DELIMITER_CANDIDATES,
                     default: str = rules.DEFAULT_DELIMITER) -> Column:
    """Delimiter of one file, from its first ``sample_bytes`` bytes.

    Per candidate: the most frequent nonzero count per record outside quotes
    (ties to the larger count) and the number of records sharing it. The
    candidate shared by most records wins, then the larger count, then
    candidate order. A file where no candidate occurs gets ``default``.
    A last record cut by the sample is ignored.
    """
    def whole_records(text: Column) -> Column:
        cut = (F.length(content) > sample_bytes) & ~text.rlike("[\\r\\n]$")
        return let(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda recs: F.when(
            cut, F.slice(recs, 1, F.greatest(F.size(recs) - 2, F.lit(0)))).otherwise(recs))

    kept = let(decode_text(F.substring(content, 1, sample_bytes)), whole_records)
    plains = F.transform(F.filter(kept, lambda r: r != F.lit("")), _outside_quotes)
    best = let(plains, lambda p: F.greatest(*[_delimiter_score(p, i, d) for i, d in enumerate(candidates)]))
    return let(best, lambda pick: F.when(pick["n_rec"] > 0, pick["delim"]).otherwise(F.lit(default)))


def detect_delimiters(sheet_files: DataFrame) -> DataFrame:
    """Delimiter per distinct source."""
    return distinct_uploads(sheet_files).select("source", choose_delimiter(F.col("content")).alias("delimiter"))


def _split_fields(record: Column, delim: Column) -> Column:
    branches = None
    for d in rules.DELIMITER_CANDIDATES:
        quoted = F.regexp_extract_all(F.concat(record, F.lit(d)), F.lit(_field_pattern(d)), 1)
        e = F.when(record.contains('"'), quoted).otherwise(F.split(record, f"\\{d}" if d == "|" else d, -1))
        branches = F.when(delim == d, e) if branches is None else branches.when(delim == d, e)
    return branches


def unquote_cell(raw: Column, missing=rules.MISSING_VALUE_TOKENS) -> Column:
    """Cell value of a raw field: quotes removed, missing-value tokens read as empty."""
    inner = F.replace(F.regexp_extract(raw, '^"((?:[^"]++|"")*+)"', 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(raw, '(?s)^"(?:[^"]++|"")*+"(.*)$', 1)
    value = F.when(raw.startswith('"'), F.concat(inner, tail)).otherwise(raw)
    return F.when(value.isin(*missing), F.lit("")).otherwise(value)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark rewrites references to a projected column into copies of its
    defining expression (for instance when a filter is pushed below the
    projection), which would repeat an expensive per-file parse for every
    reference. A lambda variable is bound once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _parse(content: Column) -> Column:
    records = split_records(decode_text(content))

    def with_rows(d: Column) -> Column:
        def verdict(rows: Column) -> Column:
            width = F.size(F.get(rows, 0))
            wide_at = F.array_position(F.transform(rows, lambda f: F.size(f) > width), True)
            bad_row = F.when(wide_at > 0, (wide_at - 1).cast("int"))
            reason = (F.when(F.size(rows) == 0, F.lit("empty"))
                      .when(wide_at > 0, F.lit("too_wide")))
            return F.struct(d.alias("delimiter"), rows.alias("rows"),
                            F.when(F.size(rows) > 0, width).alias("width"),
                            bad_row.alias("bad_row"), reason.alias("reason"))

        return let(F.transform(records, lambda r: _split_fields(r, d)), verdict)

    return let(choose_delimiter(content), with_rows)


def parse_uploads(sheet_files: DataFrame) -> DataFrame:
    """One row per distinct source with its date and its parse in struct column ``p``.

    ``p`` holds delimiter, rows (array of raw-field arrays), width (fields of
    the first record), bad_row (first record wider than the first one) and
    reason (``empty``, ``too_wide`` or null when the file is readable).
    Parsing is the costly part of reading sheets, so a job that needs several
    of the tables below stores this one first.
    """
    return distinct_uploads(sheet_files).select("source", sheet_date(F.col("content")).alias("sheet_date"),
                                                _parse(F.col("content")).alias("p"))


def unreadable_sheets(parsed: DataFrame) -> DataFrame:
    """Parsed sheets that are no grid: ``empty`` or ``too_wide``, with the first offending record."""
    verdict = F.struct(F.col("p.reason").alias("reason"),
                       F.when(F.col("p.reason") == "too_wide", F.col("p.bad_row")).cast("int").alias("row_idx"))
    return (parsed.select("source", F.explode(F.when(F.col("p.reason").isNotNull(), F.array(verdict))).alias("q"))
            .select("source", "q.reason", "q.row_idx"))


def quarantine_bad_files(sheet_files: DataFrame) -> DataFrame:
    """Sheet files that cannot be parsed, with the reason."""
    return unreadable_sheets(parse_uploads(sheet_files))


def _readable_rows(parsed: DataFrame) -> DataFrame:
    """``(source, width, row_idx, fields)`` for every record of the readable sheets."""
    rows = F.when(F.col("p.reason").isNull(), F.col("p.rows"))
    return (parsed.select("source", F.col("p.width").alias("width"), F.posexplode(rows).alias("row_idx", "fields"))
            .withColumn("row_idx", F.col("row_idx").cast("int")))


def readable_sources(parsed: DataFrame) -> DataFrame:
    return parsed.select(F.explode(F.when(F.col("p.reason").isNull(), F.array("source"))).alias("source"))


def scan_cell_grid(sheet_files: DataFrame) -> DataFrame:
    """Headerless string grid of each readable sheet, short records padded with empty cells."""
    rows = _readable_rows(parse_uploads(sheet_files))
    cells = F.transform("fields", lambda f: unquote_cell(f))
    padding = F.array_repeat(F.lit(""), F.col("width") - F.size("fields"))
    return rows.select("source", "row_idx", F.concat(cells, padding).alias("cells"))


def sheet_cells(parsed: DataFrame) -> DataFrame:
    """Long form of the grid: one row per non-empty cell ``(source, row_idx, col_idx, cell)``."""
    rows = _readable_rows(parsed)
    return (rows.select("source", "row_idx", F.posexplode("fields").alias("col_idx", "raw"))
            .filter(F.col("raw") != "")  # most fields are empty and need no unquoting
            .select("source", "row_idx", F.col("col_idx").cast("int").alias("col_idx"),
                    unquote_cell(F.col("raw")).alias("cell"))
            .filter(F.col("cell") != ""))


_DATE_TOKEN = "(?U)\\b\\d{1,2}[/\\-.\\s]\\d{1,2}[/\\-.\\s]\\d{2,4}\\b"
_DATE_PARTS = "^(\\d{1,2})([/.-])(\\d{1,2})\\2(\\d{2}|\\d{4})$"


def day_month_year(token: Column) -> Column:
    """Date of a ``d/m/y`` token with one separator kind; 2-digit years 69-99 are 19yy."""
    d = F.regexp_extract(token, _DATE_PARTS, 1).try_cast("int")
    m = F.regexp_extract(token, _DATE_PARTS, 3).try_cast("int")
    ytxt = F.regexp_extract(token, _DATE_PARTS, 4)
    y = ytxt.try_cast("int")
    year = F.when(F.length(ytxt) == 2, F.when(y >= 69, y + 1900).otherwise(y + 2000)).otherwise(y)
    iso = F.format_string("%04d-%02d-%02d", year, m, d)
    return F.when(token.rlike(_DATE_PARTS) & (year >= 1), F.try_to_date(iso, "yyyy-MM-dd"))


def sheet_date(content: Column, sample_bytes: int = rules.DATE_SAMPLE_BYTES,
               max_lines: int = rules.DATE_SAMPLE_LINES) -> Column:
    """Order date of a sheet as ``dd/MM/yyyy``: first valid date on a line with ``fecha``, else the first."""
    lines = F.slice(F.split(decode_text(F.substring(content, 1, sample_bytes)), _PHYSICAL_LINE_BREAK, -1), 1, max_lines)

    def dates(line: Column, line_no: Column) -> Column:
        plain = ~line.rlike("(?iU)\\bfecha\\b")
        return F.transform(F.regexp_extract_all(line, F.lit(_DATE_TOKEN), 0), lambda token, at: F.struct(
            plain.alias("plain"), line_no.alias("line_no"), at.alias("at"), day_month_year(token).alias("date")))

    found = F.filter(F.flatten(F.transform(lines, dates)), lambda d: d["date"].isNotNull())
    return F.date_format(F.array_min(found)["date"], "dd/MM/yyyy")


def detect_sheet_dates(sheet_files: DataFrame) -> DataFrame:
    """Order date per distinct source, null where the top of the sheet has none."""
    return distinct_uploads(sheet_files).select("source", sheet_date(F.col("content")).alias("sheet_date"))
