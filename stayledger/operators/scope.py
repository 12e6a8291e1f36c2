"""Report scope: date range on a basis date, one listing, named presets and the data's bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.model import Ledger, Scope


def scope_reservations(rows: DataFrame, scope: Scope) -> DataFrame:
    """Bookings whose basis date lies in the inclusive range and whose listing matches.

    Each part is optional; any bound drops rows with a NULL basis date. Plain column
    predicates, so Catalyst pushes them into the Parquet scan.
    """
    basis = F.col(scope.basis)
    if scope.date_from is not None:
        rows = rows.filter(basis >= F.lit(scope.date_from))
    if scope.date_to is not None:
        rows = rows.filter(basis <= F.lit(scope.date_to))
    if scope.listing_id is not None:
        rows = rows.filter(F.col("listing_id") == F.lit(scope.listing_id))
    return rows


def scope_expenses(expenses: DataFrame, scope: Scope) -> DataFrame:
    """Expenses dated in the inclusive range; a listing filter also keeps shared (NULL listing) rows."""
    d = F.col("expense_date")
    if scope.date_from is not None:
        expenses = expenses.filter(d >= F.lit(scope.date_from))
    if scope.date_to is not None:
        expenses = expenses.filter(d <= F.lit(scope.date_to))
    if scope.listing_id is not None:
        expenses = expenses.filter((F.col("listing_id") == F.lit(scope.listing_id)) | F.col("listing_id").isNull())
    return expenses


def date_bounds(ledger: Ledger, basis: str = "start_date") -> DataFrame:
    """Earliest and latest date over the bookings' basis date (cancelled included) and expense dates.

    One row; both NULL when there is no date at all.
    """
    dates = ledger.reservations.select(F.col(basis).alias("d")).unionByName(
        ledger.expenses.select(F.col("expense_date").alias("d"))
    )
    return dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))


PRESETS = ("month", "year", "ytd", "12m", "all")


def preset_range(preset: str, as_of: dt.date) -> tuple[dt.date, dt.date] | None:
    """The inclusive range a named preset covers on day ``as_of``; None for 'all' (data bounds)."""
    if preset == "month":
        first = as_of.replace(day=1)
        nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return first, nxt - dt.timedelta(days=1)
    if preset == "year":
        return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)
    if preset == "ytd":
        return dt.date(as_of.year, 1, 1), as_of
    if preset == "12m":
        months = as_of.year * 12 + as_of.month - 1 - 11
        return dt.date(months // 12, months % 12 + 1, 1), as_of
    return None


def preset_ranges(ledger: Ledger, as_of: dt.date, basis: str = "start_date") -> DataFrame:
    """One row per preset with its resolved inclusive range; 'all' takes the data bounds."""
    spark = ledger.reservations.sparkSession
    fixed = [(p, *preset_range(p, as_of)) for p in PRESETS if p != "all"]
    ranges = spark.createDataFrame(fixed, "preset string, from_date date, to_date date")
    bounds = date_bounds(ledger, basis).select(F.lit("all").alias("preset"), F.col("lo").alias("from_date"), F.col("hi").alias("to_date"))
    return ranges.unionByName(bounds)


def preset_counts(ledger: Ledger, as_of: dt.date, basis: str = "start_date") -> DataFrame:
    """Bookings (cancelled included) and expenses each preset keeps, with each preset's range.

    One pass over each table with a conditional count per preset, which also finds the data
    bounds that 'all' spans; 'all' keeps every dated row, since its bounds are the earliest and
    latest of those very dates.
    """
    fixed = [(p, *preset_range(p, as_of)) for p in PRESETS if p != "all"]

    def counts(df: DataFrame, col: str, prefix: str) -> DataFrame:
        d = F.col(col)
        return df.agg(
            *[F.count(F.when((d >= F.lit(lo)) & (d <= F.lit(hi)), 1)).alias(f"{prefix}{p}") for p, lo, hi in fixed],
            F.count(d).alias(f"{prefix}all"),
            F.min(d).alias(f"{prefix}lo"),
            F.max(d).alias(f"{prefix}hi"),
        )

    both = counts(ledger.reservations, basis, "r_").crossJoin(counts(ledger.expenses, "expense_date", "e_"))
    ranges = {p: (F.lit(lo), F.lit(hi)) for p, lo, hi in fixed}
    ranges["all"] = (F.least("r_lo", "e_lo"), F.greatest("r_hi", "e_hi"))
    return both.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(p).alias("preset"), ranges[p][0].alias("from_date"), ranges[p][1].alias("to_date"),
                F.col(f"r_{p}").cast("bigint").alias("reservations"), F.col(f"e_{p}").cast("bigint").alias("expenses"),
            )
            for p in PRESETS
        ]))
    )
