"""Searches over bookings, expenses and side notes, the booking sort, and list totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import money_sum
from stayledger.functions.text import contains_ci, like_contains
from stayledger.model import Scope
from stayledger.operators.ordering import with_position
from stayledger.operators.scope import scope_expenses, scope_reservations

# Booking list columns a user may sort by; any other name sorts by check-in.
SORTABLE = (
    "start_date", "end_date", "booked_date", "earnings", "earnings_raw", "earnings_awaiting", "nights",
    "nights_raw", "net", "guest_name", "is_cancelled", "payout_received", "payout_date", "listing_name",
    "cost_total", "cost_paid", "cost_pending", "cost_unpaid", "status", "confirmation_code",
)


@dataclass(frozen=True)
class BookingFilter:
    """Booking search: scope (dates, listing, text), exact status, cost state and payout state.

    ``cost``: 'due' (unpaid above 0) or 'paid' (nothing unpaid, something recorded).
    ``payout``: 'received' (cancelled included) or 'awaiting' (not received, not cancelled).
    """

    scope: Scope = Scope()
    status: str | None = None
    cost: str | None = None
    payout: str | None = None


def search_reservations(rows: DataFrame, f: BookingFilter) -> DataFrame:
    """Resolved booking rows matching every given part of the filter."""
    rows = scope_reservations(rows, f.scope)
    if f.status:
        rows = rows.filter(F.col("status") == F.lit(f.status))
    if f.cost == "due":
        rows = rows.filter(F.col("cost_unpaid") > 0)
    elif f.cost == "paid":
        rows = rows.filter((F.col("cost_unpaid") == 0) & (F.col("cost_total") > 0))
    if f.payout == "received":
        rows = rows.filter(F.col("payout_received"))
    elif f.payout == "awaiting":
        rows = rows.filter(~F.col("payout_received") & ~F.col("is_cancelled"))
    if f.scope.text:
        t = f.scope.text
        rows = rows.filter(
            like_contains(F.col("guest_name"), t) | like_contains(F.col("confirmation_code"), t)
            | like_contains(F.col("contact"), t) | like_contains(F.col("listing_name"), t)
            | like_contains(F.col("notes"), t)
        )
    return rows


def sort_order(sort: str, direction: str) -> list[Column]:
    """The booking list order: the chosen column (NULLs first ascending, last descending), then id
    descending."""
    name = sort if sort in SORTABLE else "start_date"
    if name == "cost_pending":
        name = "cost_unpaid"
    c = F.col(name)
    primary = c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last()
    return [primary, F.col("id").desc()]


def sorted_reservations(rows: DataFrame, sort: str, direction: str) -> DataFrame:
    """Rows with their ``position`` in the chosen order."""
    return with_position(rows, sort_order(sort, direction))


def reservation_totals(rows: DataFrame) -> DataFrame:
    """Count and sums over a booking list; zeros on an empty list."""
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        money_sum(F.col("earnings")).alias("earnings"),
        money_sum(F.col("cost_paid")).alias("cost_paid"),
        money_sum(F.col("net")).alias("net"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
        money_sum(F.col("cost_unpaid")).alias("pending"),
        money_sum(F.col("earnings_awaiting")).alias("awaiting"),
    )


@dataclass(frozen=True)
class ExpenseFilter:
    """Expense search: scope (dates, listing with shared rows, text), category and paid state."""

    scope: Scope = Scope()
    category: str | None = None
    paid: str | None = None


def search_expenses(expenses: DataFrame, listings: DataFrame, f: ExpenseFilter) -> DataFrame:
    """Matching expenses with their listing name (NULL when shared), newest first as ``position``."""
    x = scope_expenses(expenses, f.scope)
    if f.category:
        x = x.filter(F.col("category") == F.lit(f.category))
    if f.paid == "paid":
        x = x.filter(F.col("is_paid"))
    elif f.paid == "unpaid":
        x = x.filter(~F.col("is_paid"))
    if f.scope.text:
        t = f.scope.text
        x = x.filter(like_contains(F.col("category"), t) | like_contains(F.col("detail"), t) | like_contains(F.col("note"), t))
    names = listings.select(F.col("id").alias("_lid"), F.col("name").alias("listing_name"))
    return x.join(names, x.listing_id == names._lid, "left").drop("_lid")


def expense_order() -> list[Column]:
    return [F.col("expense_date").desc(), F.col("id").desc()]


def expense_totals(rows: DataFrame) -> DataFrame:
    """Count, total and unpaid over an expense list; zeros when empty."""
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        money_sum(F.col("amount")).alias("total"),
        money_sum(F.when(~F.col("is_paid"), F.col("amount"))).alias("unpaid"),
    )


def search_notes(notes: DataFrame, q: str) -> DataFrame:
    """Notes holding ``q`` literally, case ignored; ``edited`` when the stamps fall in different minutes."""
    hits = notes.filter(contains_ci(F.col("body"), q)) if q else notes
    edited = F.coalesce(
        F.date_trunc("minute", F.col("created_at")) != F.date_trunc("minute", F.col("updated_at")), F.lit(False)
    )
    return hits.withColumn("edited", edited)


def notes_order() -> list[Column]:
    return [F.col("updated_at").desc_nulls_last(), F.col("id").desc()]
