"""Date column expressions for export text: ISO, numeric day/month orders and month names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import trim_ws

NUMERIC_DATE = r"^(\d{1,2})[/\-.](\d{1,2})[/\-.](\d{2,4})$"
ISO_PREFIX = r"^(\d{4})-(\d{1,2})-(\d{1,2})"

# English month names and abbreviations, dots ignored, with their month numbers.
MONTH_NAMES = {
    "jan": 1, "january": 1, "feb": 2, "february": 2, "mar": 3, "march": 3, "apr": 4, "april": 4,
    "may": 5, "jun": 6, "june": 6, "jul": 7, "july": 7, "aug": 8, "august": 8, "sep": 9, "sept": 9,
    "september": 9, "oct": 10, "october": 10, "nov": 11, "november": 11, "dec": 12, "december": 12,
}

# Last-resort layouts tried when no other rule applies.
FALLBACK_FORMATS = ("yyyy/M/d", "M/d/yyyy H:mm[:ss]", "d-MMM-yyyy")


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])


def ymd_to_date(y: Column, m: Column, d: Column) -> Column:
    """A date from integer parts; NULL for impossible dates such as 31 February."""
    text = F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"), m.cast("string"), F.lit("-"), d.cast("string"))
    return F.when((y >= 1) & (y <= 9999), text.try_cast("date"))


def numeric_parts(s: Column) -> tuple[Column, Column, Column]:
    """The a, b, y integers of an ``a/b/y`` cell (``/``, ``-`` or ``.``); NULLs when it is not one."""
    parts = [F.nullif(F.regexp_extract(s, NUMERIC_DATE, i), F.lit("")).cast("int") for i in (1, 2, 3)]
    return parts[0], parts[1], parts[2]


def day_first_evidence(cell: Column) -> tuple[Column, Column]:
    """(says day-first, says month-first) for one trimmed date cell."""
    a, b, _ = numeric_parts(trim_ws(cell))
    return (F.coalesce((a > 12) & (b <= 12), F.lit(False)), F.coalesce((b > 12) & (a <= 12), F.lit(False)))


def parse_export_date(raw: Column, day_first: Column) -> Column:
    """Export date text to DATE, first applicable rule; NULL when nothing reads.

    1. a ``yyyy-m-d`` prefix, the rest ignored;
    2. ``a/b/y`` with ``/``, ``-`` or ``.``: a part above 12 is the day, else ``day_first``
       decides; two-digit years below 70 are 20xx, 70-99 are 19xx;
    3. three or more tokens (split on commas and white space) holding an English month name:
       the last number above 31 is the year and the first other number the day;
    4. the layouts in ``FALLBACK_FORMATS``.
    """
    return _date_from_parts(_date_parts(trim_ws(F.coalesce(raw, F.lit("")))), day_first)


def _date_parts(s: Column) -> Column:
    """Everything the rules need from a trimmed cell, as one struct (evaluated once)."""
    sep = r"[,\s\p{Z}\x{FEFF}]"
    names = "|".join(sorted(MONTH_NAMES, key=len, reverse=True))
    month_word = F.regexp_extract(F.lower(F.regexp_replace(s, r"\.", "")), rf"(?:^|{sep})({names})(?={sep}|$)", 1)
    numbers = F.transform(F.regexp_extract_all(s, F.lit(rf"(?:^|{sep})([0-9]+)(?={sep}|$)"), F.lit(1)), lambda t: t.try_cast("bigint"))
    letters = s.rlike("[A-Za-z]")
    return F.struct(
        s.alias("s"),
        F.split(F.nullif(F.regexp_extract(s, ISO_PREFIX, 0), F.lit("")), "-").alias("iso"),
        F.split(F.translate(F.nullif(F.regexp_extract(s, NUMERIC_DATE, 0), F.lit("")), "-.", "//"), "/").alias("num"),
        # Only cells with letters can name a month.
        F.when(letters, F.struct(
            F.try_element_at(_month_map(), month_word).alias("month"),
            F.try_element_at(F.filter(numbers, lambda v: v > 31), F.lit(-1)).alias("year"),
            F.try_element_at(F.filter(numbers, lambda v: v <= 31), F.lit(1)).alias("day"),
            F.regexp_count(s, F.lit(rf"[^,\s\p{{Z}}\x{{FEFF}}]+")).alias("tokens"),
        )).alias("named"),
    )


def _date_from_parts(p: Column, day_first: Column) -> Column:
    s, named = p["s"], p["named"]
    iso, (a, b, y0) = ([F.get(p[field], F.lit(i)).try_cast("int") for i in range(3)] for field in ("iso", "num"))
    y = F.when(y0 < 70, y0 + 2000).when(y0 < 100, y0 + 1900).otherwise(y0)
    day_is_a = (a > 12) | ((b <= 12) & day_first)
    mo = F.when(day_is_a, b).otherwise(a)
    dd = F.when(day_is_a, a).otherwise(b)
    numeric_date = F.when((mo >= 1) & (mo <= 12) & (dd >= 1) & (dd <= 31), ymd_to_date(y, mo, dd))
    named_date = F.when(
        (named["tokens"] >= 3) & named["month"].isNotNull() & (named["day"] > 0) & named["year"].isNotNull(),
        ymd_to_date(named["year"], named["month"], named["day"]),
    )
    fallback = F.when(s.rlike("[0-9]"), F.coalesce(*[F.try_to_date(s, fmt) for fmt in FALLBACK_FORMATS]))
    return (
        F.when(s == "", F.lit(None).cast("date"))
        .when(iso[0].isNotNull(), ymd_to_date(*iso))
        .when(a.isNotNull(), numeric_date)
        .otherwise(F.coalesce(named_date, fallback))
    )


def with_export_dates(df: DataFrame, cells: dict[str, str], day_first: Column) -> DataFrame:
    """Add parsed date columns (output name -> raw text column) to ``df``.

    The per-cell parts are computed in one projection and the dates in the next, so each
    regular expression runs once per cell and the generated code of each step stays small.
    """
    staged = df.select("*", *[_date_parts(trim_ws(F.coalesce(F.col(raw), F.lit("")))).alias(f"_dp_{out}") for out, raw in cells.items()])
    return staged.select(
        *df.columns, *[_date_from_parts(F.col(f"_dp_{out}"), day_first).alias(out) for out in cells]
    )
