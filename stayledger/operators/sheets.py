"""Export datasets: the reports as flat sheets with display columns and titled headers.

Money is rounded to 3 decimals (halves toward positive infinity), flags read 'Yes' or 'No',
missing text is the empty string. Each builder returns a DataFrame with snake_case columns;
``TITLES`` gives the header each column carries when written out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.labels import long_label
from stayledger.functions.money import round_half_up
from stayledger.model import KIND_KEYS, MONEY, MONEY_SUM, Ledger, Scope
from stayledger.operators import reports
from stayledger.operators.ledger_views import reservation_ledger
from stayledger.operators.ordering import with_position
from stayledger.operators.search import BookingFilter, ExpenseFilter, search_expenses, search_reservations
from stayledger.operators.settings import settings

TITLES: dict[str, dict[str, str]] = {
    "reservations": {
        "confirmation_code": "Confirmation code", "listing": "Listing", "status": "Status", "cancelled": "Cancelled",
        "guest": "Guest", "contact": "Contact", "adults": "Adults", "children": "Children", "infants": "Infants",
        "check_in": "Check-in", "check_out": "Check-out", "nights": "Nights", "booked": "Booked",
        "earnings_airbnb": "Earnings (Airbnb)", "payout_received": "Payout received", "payout_date": "Payout date",
        "earnings_in_bank": "Earnings in bank", "earnings_awaiting_bank": "Earnings awaiting bank",
        "watchman": "Watchman", "water_bottles": "Water bottles", "fruits": "Fruits", "dry_cleaning": "Dry cleaning",
        "costs_recorded": "Costs recorded", "costs_paid": "Costs paid (deducted)",
        "costs_pending": "Costs pending (not deducted)", "net_profit": "Net profit", "currency": "Currency", "notes": "Notes",
    },
    "charges": {
        "confirmation_code": "Confirmation code", "listing": "Listing", "guest": "Guest", "check_in": "Check-in",
        "charge": "Charge", "amount": "Amount", "payment_processed": "Payment processed", "date_paid": "Date paid",
        "note": "Note",
    },
    "expenses": {
        "expense_date": "Date", "category": "Category", "detail": "Detail", "listing": "Listing", "amount": "Amount",
        "payment_processed": "Payment processed", "date_paid": "Date paid", "note": "Note",
    },
    "periods": {
        "period": "Month", "bookings": "Bookings", "nights": "Nights", "earnings_in_bank": "Earnings in bank",
        "awaiting_bank": "Awaiting bank", "booking_paid": "Booking paid", "bills_paid": "Bills paid",
        "costs_paid": "Costs paid (deducted)", "net_profit": "Net profit", "pending": "Pending (not deducted)",
        "margin_pct": "Margin %",
    },
    "summary": {"item": "Item", "value": "Value"},
    "cost_breakdown": {"Cost": "Cost", "Type": "Type", "Entries": "Entries", "Amount": "Amount", "Unpaid": "Unpaid"},
    "charge_periods": {
        "period": "Period", "watchman_profit": "Watchman profit", "water_bottles": "Water bottles", "fruits": "Fruits",
        "dry_cleaning": "Dry cleaning", "entries": "Entries", "total": "Total", "paid": "Paid", "unpaid": "Unpaid",
    },
    "notes": {"added": "Added", "last_edited": "Last edited", "note": "Note"},
}

KIND_COLUMNS = {"watchman": "watchman", "water": "water_bottles", "fruits": "fruits", "drycleaning": "dry_cleaning"}


def yes_no(c: Column) -> Column:
    return F.when(c, F.lit("Yes")).otherwise(F.lit("No"))


def text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def money3(c: Column) -> Column:
    return round_half_up(c, 3).cast(MONEY)


def export_reservations(ledger: Ledger, f: BookingFilter = BookingFilter()) -> DataFrame:
    """Every booking in the search as 28 columns: raw and resolved earnings, one column per
    known charge kind (0 when absent), costs and net. Charges are aggregated once per booking:
    the per-kind amounts are a fixed-value pivot inside the same aggregate as the costs."""
    rows = search_reservations(reservation_ledger(ledger, per_kind=KIND_KEYS), f)
    cur = F.broadcast(settings(ledger.meta).select(F.col("currency").alias("_cur")))
    j = rows.crossJoin(cur)
    return j.select(
        "confirmation_code",
        F.col("listing_name").alias("listing"),
        text(F.col("status")).alias("status"),
        yes_no(F.col("is_cancelled")).alias("cancelled"),
        text(F.col("guest_name")).alias("guest"),
        text(F.col("contact")).alias("contact"),
        "adults", "children", "infants",
        F.col("start_date").alias("check_in"),
        F.col("end_date").alias("check_out"),
        F.col("nights_raw").alias("nights"),
        F.col("booked_date").alias("booked"),
        money3(F.col("earnings_raw")).alias("earnings_airbnb"),
        yes_no(F.col("payout_received")).alias("payout_received"),
        "payout_date",
        money3(F.col("earnings")).alias("earnings_in_bank"),
        money3(F.col("earnings_awaiting")).alias("earnings_awaiting_bank"),
        *[money3(F.coalesce(F.col(f"kind_{k}"), F.lit(0))).alias(c) for k, c in KIND_COLUMNS.items()],
        money3(F.col("cost_total")).alias("costs_recorded"),
        money3(F.col("cost_paid")).alias("costs_paid"),
        money3(F.col("cost_unpaid")).alias("costs_pending"),
        money3(F.col("net")).alias("net_profit"),
        F.coalesce(F.col("currency"), F.col("_cur")).alias("currency"),
        text(F.col("notes")).alias("notes"),
    )


def export_charges(ledger: Ledger, f: BookingFilter = BookingFilter()) -> DataFrame:
    """Every charge of the bookings in the search, with the kind's label or its raw key."""
    rows = search_reservations(reservation_ledger(ledger), f).select(
        F.col("id").alias("reservation_id"), "confirmation_code", "listing_name", "guest_name", "start_date"
    )
    j = ledger.booking_charges.join(rows, "reservation_id", "inner")
    return j.select(
        "confirmation_code",
        F.col("listing_name").alias("listing"),
        text(F.col("guest_name")).alias("guest"),
        F.col("start_date").alias("check_in"),
        reports.kind_label(F.col("kind")).alias("charge"),
        money3(F.col("amount")).alias("amount"),
        yes_no(F.col("is_paid")).alias("payment_processed"),
        "date_paid",
        text(F.col("note")).alias("note"),
    )


def export_expenses(ledger: Ledger, f: ExpenseFilter = ExpenseFilter()) -> DataFrame:
    """Every expense in the search; shared expenses read 'All listings'."""
    x = search_expenses(ledger.expenses, ledger.listings, f)
    return x.select(
        "expense_date", "category", text(F.col("detail")).alias("detail"),
        F.coalesce(F.col("listing_name"), F.lit("All listings")).alias("listing"),
        money3(F.col("amount")).alias("amount"),
        yes_no(F.col("is_paid")).alias("payment_processed"),
        "date_paid", text(F.col("note")).alias("note"),
    )


def export_periods(ledger: Ledger, grain: str = "month", scope: Scope = Scope()) -> DataFrame:
    """The monthly (or yearly) report as 11 columns with a period label and margin percent."""
    p = reports.period_report(ledger, grain, scope)
    margin = F.when(
        F.col("earnings") != 0,
        round_half_up((F.col("net") * F.lit(100)).cast("decimal(38,9)") / F.col("earnings"), 1).cast("double"),
    ).otherwise(F.lit(0.0))
    return p.select(
        long_label(F.col("period"), grain).alias("period"),
        F.col("period").alias("_key"),
        "bookings", "nights",
        F.col("earnings").alias("earnings_in_bank"),
        F.col("awaiting").alias("awaiting_bank"),
        F.col("booking_costs").alias("booking_paid"),
        F.col("expenses").alias("bills_paid"),
        F.col("costs").alias("costs_paid"),
        F.col("net").alias("net_profit"),
        "pending",
        margin.alias("margin_pct"),
    )


def _money_text(c: Column) -> Column:
    return round_half_up(c.cast("decimal(38,9)"), 3).cast("string")


SUMMARY_ITEMS = (
    ("Bookings (excluding cancelled)", "bookings", "count"),
    ("Cancelled bookings (excluded)", "cancelled", "count"),
    ("Nights", "nights", "count"),
    ("Earnings in bank", "earnings", "money"),
    ("Earnings awaiting bank", "awaiting", "money"),
    ("Payouts not received", "awaiting_count", "count"),
    ("Earnings booked (in bank + awaiting)", "earnings_eligible", "money"),
    None,
    ("Deducted — per-booking paid", "booking_costs", "money"),
    ("Deducted — bills paid", "expenses", "money"),
    ("Deducted — total", "deducted", "money"),
    ("Net profit", "net", "money"),
    ("Margin %", "margin", "percent"),
    None,
    ("Pending — per-booking", "unpaid_booking", "money"),
    ("Pending — bills", "unpaid_expenses", "money"),
    ("Pending — total (not deducted)", "pending", "money"),
    ("Net profit once pending is paid", "net_after_pending", "money"),
    None,
    ("Costs recorded (paid + pending)", "committed", "money"),
    ("Avg earnings per night", "per_night", "money"),
    ("Avg per booking", "avg_booking", "money"),
)


def export_summary(ledger: Ledger, scope: Scope = Scope(), generated: dt.datetime | None = None) -> DataFrame:
    """The headline summary in long form: context rows, then labelled measures."""
    generated = generated or dt.datetime.now(dt.timezone.utc)
    s = reports.summary(ledger, scope).crossJoin(F.broadcast(settings(ledger.meta).select(F.col("currency").alias("_cur"))))
    basis = {"start_date": "Check-in date", "end_date": "Check-out date", "booked_date": "Booked date"}[scope.basis]
    period = f"{scope.date_from or 'start'} to {scope.date_to or 'today'}"
    entries: list[tuple[Column, Column]] = [
        (F.lit("Stay ledger — summary"), F.lit("")),
        (F.lit("Generated"), F.lit(generated.isoformat())),
        (F.lit("Period"), F.lit(period)),
        (F.lit("Attributed by"), F.lit(basis)),
        (F.lit("Listing"), F.lit("All listings") if scope.listing_id is None else F.lit(str(scope.listing_id))),
        (F.lit("Currency"), F.col("_cur")),
        (F.lit(""), F.lit("")),
    ]
    for item in SUMMARY_ITEMS:
        if item is None:
            entries.append((F.lit(""), F.lit("")))
            continue
        label, col, kind = item
        c = F.col(col)
        if kind == "count":
            v = c.cast("bigint").cast("string")
        elif kind == "percent":
            v = round_half_up((c * F.lit(100)).cast("decimal(38,9)"), 1).cast("string")
        else:
            v = _money_text(c)
        entries.append((F.lit(label), v))
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), label.alias("item"), value.alias("value"))
        for i, (label, value) in enumerate(entries)
    ])
    return s.select(F.inline(rows))


def export_cost_breakdown(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """The cost breakdown as cost, type, entries, amount and unpaid, largest first."""
    c = reports.cost_breakdown(ledger, scope)
    return c.select(
        F.col("rank").alias("position"), F.col("label").alias("Cost"), F.col("grp").alias("Type"),
        F.col("entries").alias("Entries"), F.col("amount").alias("Amount"), F.col("unpaid").alias("Unpaid"),
    )


def charge_total_row(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """The 'Total' row of charges by period, taken from the per-kind summary (known kinds only)."""
    s = reports.charge_summary(ledger, scope, "accrual")
    wide = s.groupBy().pivot("kind", list(KIND_KEYS)).agg(F.first("amount"))
    tot = reports.charge_totals(ledger, scope, "accrual")
    return wide.crossJoin(tot).select(
        F.lit("Total").alias("period"), F.lit("~").alias("_key"),
        *[F.col(k).cast(MONEY_SUM).alias(c if c != "watchman" else "watchman_profit") for k, c in KIND_COLUMNS.items()],
        "entries", F.col("amount").alias("total"), "paid", "unpaid",
    )


def export_charge_periods(ledger: Ledger, grain: str = "month", scope: Scope = Scope(), total: DataFrame | None = None) -> DataFrame:
    """Charges by period and kind, always dated by the booking, with their 'Total' row. It is the
    same for every grain, so sheets of several grains can share one as ``total``."""
    p = reports.charge_periods(ledger, grain, scope, dating="accrual")
    body = p.select(
        long_label(F.col("period"), grain).alias("period"),
        F.col("period").alias("_key"),
        *[F.col(k).alias(c if c != "watchman" else "watchman_profit") for k, c in KIND_COLUMNS.items()],
        "entries", "total", "paid", "unpaid",
    )
    return body.unionByName(charge_total_row(ledger, scope) if total is None else total)


def export_notes(notes: DataFrame) -> DataFrame:
    """Every side note, most recently edited first, with its added and last-edited times."""
    rows = notes.select("id", F.col("created_at").alias("added"), F.col("updated_at").alias("last_edited"), F.col("body").alias("note"))
    ranked = with_position(rows, [F.col("last_edited").desc_nulls_last(), F.col("id").desc()])
    return ranked.select("position", "added", "last_edited", "note")
