"""CSV files for spreadsheet users: UTF-8 with a byte-order mark, CRLF line ends, minimal quoting.

Records are rendered with Spark SQL expressions and written by the executors with the text
writer, one file per partition. Every file starts with U+FEFF and the header row. NULL and
empty text are empty cells; a cell is quoted only when it holds a comma, a double quote, CR or
LF, with inner quotes doubled and any line break inside written as CRLF. Nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRLF = "\r\n"
BOM = "\ufeff"


def quote_cell(value: Column) -> Column:
    """One rendered cell."""
    v = F.coalesce(value, F.lit(""))
    inner = F.regexp_replace(F.regexp_replace(v, '"', '""'), r"\r\n|\r|\n", CRLF)
    return F.when(v.rlike(r'[,"\r\n]'), F.concat(F.lit('"'), inner, F.lit('"'))).otherwise(v)


def cell_text(df: DataFrame, name: str) -> Column:
    """A column as cell text: dates yyyy-MM-dd, instants in ISO-8601 UTC, numbers as written."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("Yes")).when(~c, F.lit("No"))
    return c.cast("string")


def render_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(record): each row as one CSV record, without its line end."""
    return df.select(F.concat_ws(",", *[quote_cell(cell_text(df, c)) for c in columns]).alias("record"))


def header_line(titles: Sequence[str]) -> str:
    def q(t: str) -> str:
        return '"' + t.replace('"', '""') + '"' if any(ch in t for ch in ',"\r\n') else t

    return ",".join(q(t) for t in titles)


def write_csv(df: DataFrame, folder: str, columns: Sequence[str], titles: Sequence[str],
              order: Sequence[Column] = (), written: Observation | None = None) -> DataFrame:
    """Write ``columns`` of ``df`` (in ``order``) as CSV files under the new ``folder``; returns
    the rendered data records. A header-only file is always written, so an empty report still
    yields a readable file. ``written`` observes ``row_count``, the data records as they are
    written, so counting them needs no second pass."""
    records = render_records(df, columns)
    if order:  # Rendered first: only each record's text and its sort keys are shuffled.
        records = records.orderBy(*order)
    spark = df.sparkSession
    header = BOM + header_line(titles)
    sentinel = spark.range(1).select(F.lit(None).cast("string").alias("record")).coalesce(1)
    first = F.monotonically_increasing_id() == F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    value = (
        F.when(first & F.col("record").isNull(), F.lit(header))
        .when(first, F.concat(F.lit(header + CRLF), F.col("record")))
        .otherwise(F.col("record"))
    )
    lines = sentinel.unionAll(records)
    if written:
        lines = lines.observe(written, F.count("record").alias("row_count"))
    lines.select(value.alias("value")).write.option("lineSep", CRLF).text(folder)
    return records
