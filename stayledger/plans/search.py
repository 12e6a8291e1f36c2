"""Search and list jobs over a ledger folder, with the parameters named in each docstring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayledger.model import Scope
from stayledger.operators import search
from stayledger.operators.ledger_views import reservation_ledger
from stayledger.operators.ordering import with_position
from stayledger.sources.ledger_io import load_ledger

BOOKING_QUERY = search.BookingFilter(Scope(text="ha"), cost="due", payout="awaiting")
EXPENSE_QUERY = search.ExpenseFilter(Scope(text="pa"), category="Other", paid="unpaid")


def _bookings(spark: SparkSession, folder: str, f: search.BookingFilter) -> DataFrame:
    return search.search_reservations(reservation_ledger(load_ledger(spark, folder)), f)


def reservation_search(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings with unpaid costs, payout awaited, text 'ha' anywhere in guest, code, contact,
    listing or notes."""
    return _bookings(spark, folder, BOOKING_QUERY).select("id")


def reservation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over the booking search above."""
    return search.reservation_totals(_bookings(spark, folder, BOOKING_QUERY))


def reservation_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking's position by listing name ascending, then id descending."""
    rows = _bookings(spark, folder, search.BookingFilter())
    return search.sorted_reservations(rows.select("id", "listing_name"), "listing_name", "asc").select("id", "position")


def _expenses(spark: SparkSession, folder: str, f: search.ExpenseFilter) -> DataFrame:
    ledger = load_ledger(spark, folder)
    return search.search_expenses(ledger.expenses, ledger.listings, f)


def expense_search(spark: SparkSession, folder: str) -> DataFrame:
    """Unpaid 'Other' expenses with 'pa' in category, detail or note, newest first."""
    hits = _expenses(spark, folder, EXPENSE_QUERY).select("id", "listing_name", "expense_date")
    return with_position(hits, search.expense_order()).select("id", "listing_name", "position")


def expense_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals over the expense search above."""
    return search.expense_totals(_expenses(spark, folder, EXPENSE_QUERY))


def notes_search(spark: SparkSession, folder: str) -> DataFrame:
    """Side notes holding 'gas', most recently edited first."""
    hits = search.search_notes(load_ledger(spark, folder).notes, "gas").select("id", "updated_at", "edited")
    return with_position(hits, search.notes_order()).select("id", "position", "edited")
