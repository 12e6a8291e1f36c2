"""Money column expressions: tolerant parsing of export text, rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import trim_ws
from stayledger.model import MONEY, MONEY_SUM

# Arabic-Indic (U+0660-0669) and Extended Arabic-Indic (U+06F0-06F9) digits, and their ASCII values.
EASTERN_DIGITS = "٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "01234567890123456789"

# A currency token: two or three ASCII letters, or one of these signs.
CURRENCY_PATTERN = r"([A-Za-z]{2,3}|[$£€₪﷼])"


def parse_amount(raw: Column) -> Column:
    """Free text to an exact DECIMAL(24,6); unusable text is 0.

    Eastern digits become ASCII; the value is negative when the trimmed text is wholly
    in parentheses or holds a hyphen anywhere; only digits and dots are kept, the first
    dot is the decimal point and later dots are dropped. A decimal comma is not
    understood, so ``12,50`` is 1250. Longer fractions round half up to 6 decimals.
    """
    return _amount_from_parts(_amount_parts(raw))


def _amount_parts(raw: Column) -> Column:
    """Whether a cell's amount is negative, and its digits and dots."""
    s = trim_ws(F.translate(F.coalesce(raw, F.lit("")), EASTERN_DIGITS, ASCII_DIGITS))
    return F.struct((s.rlike(r"^\(.*\)$") | (F.instr(s, "-") > 0)).alias("negative"), F.regexp_replace(s, r"[^0-9.]+", "").alias("kept"))


def _amount_from_parts(p: Column) -> Column:
    kept = p["kept"]
    int_part = F.substring_index(kept, ".", 1)
    frac_all = F.when(F.instr(kept, ".") > 0, F.translate(F.substring(kept, F.instr(kept, ".") + 1, 1 << 30), ".", "")).otherwise(F.lit(""))
    # Seven fraction digits are enough to round half up at the sixth exactly.
    text = F.concat(F.when(int_part == "", F.lit("0")).otherwise(int_part), F.lit("."), F.substring(F.concat(frac_all, F.lit("0")), 1, 7))
    value = F.round(text.try_cast("decimal(38,7)"), 6).try_cast("decimal(24,6)")
    value = F.when((int_part == "") & (frac_all == ""), F.lit(0).cast("decimal(24,6)")).otherwise(value)
    return F.when(p["negative"], -value).otherwise(value).cast("decimal(24,6)")


def with_amounts(df: DataFrame, cells: dict[str, str]) -> DataFrame:
    """Add parsed amounts (output name -> raw text column) to ``df``.

    The cells' digits are picked out in one projection and read in the next, so each regular
    expression runs once per cell however often the amount is used.
    """
    parts = df.select("*", *[_amount_parts(F.col(raw)).alias(f"_ap_{out}") for out, raw in cells.items()])
    return parts.select(*df.columns, *[_amount_from_parts(F.col(f"_ap_{out}")).alias(out) for out in cells])


def currency_of(raw: Column) -> Column:
    """The leftmost currency token of a money cell, upper-cased; NULL when there is none."""
    return F.upper(F.nullif(F.regexp_extract(trim_ws(raw), CURRENCY_PATTERN, 1), F.lit("")))


def round_half_up(x: Column, dp: int) -> Column:
    """Round a decimal to ``dp`` places with halves toward positive infinity (-2.5 gives -2)."""
    f = 10 ** dp
    return (F.floor(x * F.lit(f) + F.lit(0.5).cast("decimal(2,1)")) / F.lit(f)).cast(f"decimal(38,{dp})")


def round_count(x: Column) -> Column:
    """Round a parsed count to an integer, halves toward positive infinity."""
    return F.floor(x + F.lit(0.5).cast("decimal(2,1)")).try_cast("int")


def money(x: Column) -> Column:
    """A stored money value, DECIMAL(18,3), rounded half toward positive infinity."""
    return round_half_up(x, 3).cast(MONEY)


def money_sum(x: Column) -> Column:
    """Exact sum of money, DECIMAL(38,3); 0 over no rows."""
    return F.coalesce(F.sum(x), F.lit(0)).cast(MONEY_SUM)


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, 0 when the divisor is 0 or NULL."""
    return F.when(F.coalesce(den, F.lit(0)) != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def fmt_number(x: Column, dp: int) -> Column:
    """Comma-grouped text with exactly ``dp`` decimals, e.g. ``-1,234.500``.

    The sign is taken before rounding, so a tiny negative prints as ``-0.000``; the value
    is rounded with halves toward positive infinity.
    """
    r = F.abs(round_half_up(x.cast("decimal(38,9)"), dp))
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.format_number(r, dp))


def fmt_money(x: Column, currency: Column, dp: int = 3) -> Column:
    """Money text with its currency label, e.g. ``JD 1,234.500``."""
    return F.concat(currency, F.lit(" "), fmt_number(x, dp))


def fmt_tile(x: Column, dp: int = 3) -> Column:
    """Compact money for a headline tile: millions at 2 decimals, thousands at 1 from 100,000."""
    a = F.abs(x)
    return (
        F.when(a >= 1_000_000, F.concat(fmt_number(x / F.lit(1_000_000), 2), F.lit("M")))
        .when(a >= 100_000, F.concat(fmt_number(x / F.lit(1_000), 1), F.lit("K")))
        .otherwise(fmt_number(x, dp))
    )
