"""Checking the books: the cash book, the ledger's own rules, and how full the listings were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.text import is_blank
from stayledger.model import MONEY, Ledger
from stayledger.operators.ledger_views import reservation_ledger
from stayledger.operators.ordering import with_position
from stayledger.operators.settings import is_cancelled


def cash_book(ledger: Ledger) -> DataFrame:
    """Every payout, charge and expense that really moved, by the day it moved, with the balance
    after it. Money of unknown date opens the book; the last balance is the summary's net profit."""
    bookings = reservation_ledger(ledger)
    charges = ledger.booking_charges.select("id", "reservation_id", "amount", "date_paid", "is_paid")

    def moved(rows: DataFrame, rank: int, source: str, date: str, amount: Column) -> DataFrame:
        return rows.select(
            F.lit(rank).alias("_rank"), F.lit(source).alias("source"), F.col("id").alias("source_id"), "listing_id",
            F.col(date).alias("date"), amount.cast(MONEY).alias("amount"),
        )

    movements = (
        moved(bookings.filter(~F.col("is_cancelled") & F.col("payout_received")), 1, "payout", "payout_date", F.col("earnings"))
        .unionByName(moved(charges.filter("is_paid").join(
            bookings.select(F.col("id").alias("reservation_id"), "listing_id"), "reservation_id"), 2, "charge", "date_paid", -F.col("amount")))
        .unionByName(moved(ledger.expenses.filter("is_paid"), 3, "expense", "date_paid", -F.col("amount")))
    )
    order = [F.col("date").asc_nulls_first(), F.col("_rank"), F.col("source_id")]
    return with_position(movements, order, running={"amount": "balance"}).drop("_rank")


def broken_rules(ledger: Ledger) -> DataFrame:
    """(table_name, row_id, rule) for every stored row and rule of the ledger that it breaks."""

    def repeated(table: DataFrame, *key: str) -> DataFrame:
        """The rows whose key others share; only such keys are joined back."""
        shared = table.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*key, F.lit(True).alias("repeated"))
        return table.join(shared, list(key), "left")

    def broken(table_name: str, rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
        names = F.array_compact(F.array(*[F.when(failed, F.lit(rule)) for rule, failed in rules.items()]))
        return rows.select(F.lit(table_name).alias("table_name"), F.col("id").alias("row_id"), F.explode(names).alias("rule"))

    listed = ledger.listings.select(F.col("id").alias("listing_id"), F.lit(True).alias("listed")).distinct()
    booked = ledger.reservations.select(F.col("id").alias("reservation_id"), is_cancelled(F.col("status")).alias("cancelled"))
    no_amount = ~F.coalesce(F.col("amount") > 0, F.lit(False))
    unlisted, repeats = F.col("listed").isNull(), F.col("repeated").isNotNull()
    undated = F.col("is_paid") & F.col("date_paid").isNull()
    parts = [
        broken("listings", repeated(ledger.listings, "name"), {"repeated key": repeats}),
        broken("reservations", repeated(ledger.reservations, "listing_id", "confirmation_code").join(listed, "listing_id", "left"), {
            "no listing": unlisted, "repeated key": repeats, "no paid date": F.col("payout_received") & F.col("payout_date").isNull()}),
        broken("booking_charges", repeated(ledger.booking_charges, "reservation_id", "kind").join(booked, "reservation_id", "left"), {
            "no booking": F.col("cancelled").isNull(), "repeated key": repeats, "no amount": no_amount, "no paid date": undated,
            "cancelled": F.col("cancelled")}),
        broken("expenses", ledger.expenses.join(listed, "listing_id", "left"), {
            "no listing": F.col("listing_id").isNotNull() & unlisted, "no amount": no_amount, "no paid date": undated,
            "no detail": (F.col("category") == "Other") & is_blank(F.col("detail"))}),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def occupancy(ledger: Ledger) -> DataFrame:
    """Per listing and month: its nights, how many were booked, and how many more than once.

    A booking fills the nights from check-in to the day before check-out, each in its own month.
    Cancelled bookings, those without both dates in order and those of unknown listings fill none.
    Months run from a listing's first to its last booked night.
    """
    stays = ledger.reservations.filter(~is_cancelled(F.col("status")) & (F.col("end_date") > F.col("start_date"))).join(
        ledger.listings.select(F.col("id").alias("listing_id")), "listing_id", "left_semi")
    nights = stays.select("listing_id", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("night"))
    booked = nights.groupBy("listing_id", "night").agg(F.count(F.lit(1)).alias("bookings"))
    months = booked.groupBy("listing_id", F.trunc("night", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("filled"), F.count(F.when(F.col("bookings") > 1, 1)).alias("clashing"))
    span = months.groupBy("listing_id").agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    every = span.select("listing_id", F.explode("months").alias("month")).join(months, ["listing_id", "month"], "left")
    days, filled = F.dayofmonth(F.last_day("month")), F.coalesce("filled", F.lit(0))
    return every.select(
        "listing_id", F.date_format("month", "yyyy-MM").alias("period"), days.alias("days"), filled.alias("filled"),
        F.coalesce("clashing", F.lit(0)).alias("clashing"), (filled.cast("double") / days).alias("occupancy"),
    )
