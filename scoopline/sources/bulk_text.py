"""Tables as bulk-load text: CSV lines that keep null and the empty string apart, as database loaders read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NULL = "\x01"  # stands for an empty field while reading; it cannot occur in the text itself


def _field(column: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(column, "yyyy-MM-dd HH:mm:ss")
    else:
        text = column.cast("string")
    if isinstance(kind, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(text.rlike('[,"\r\n]') | (text == ""), quoted).otherwise(text)
    return F.coalesce(text, F.lit(""))


def to_lines(table: DataFrame) -> DataFrame:
    """One CSV record per row in column ``line``, without the line end.

    Null is an empty field and an empty string two double quotes. Other text is
    quoted only if it holds a comma, a double quote or a line break. Times are
    written to the second.
    """
    return table.select(F.concat_ws(",", *(_field(F.col(f"`{f.name}`"), f.dataType) for f in table.schema)).alias("line"))


def from_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows that ``to_lines`` wrote."""
    options = {"nullValue": _NULL, "emptyValue": "", "escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
               "mode": "FAILFAST"}
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    return lines.select(F.from_csv("line", nullable.simpleString()[7:-1].replace(":", " "), options).alias("r")).select("r.*")


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as UTF-8 CSV to a new folder; its parts, in order of name, make one file with a header line."""
    header = table.sparkSession.createDataFrame([(",".join(table.columns),)], "line string").coalesce(1)
    header.union(to_lines(table)).write.mode("errorifexists").text(path)
