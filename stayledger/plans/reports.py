"""Report jobs over a ledger folder: each takes (spark, folder) and returns the report DataFrame.

The folder holds the ledger tables as ``<table>.parquet``. Jobs fix the documented default
scope (no dates, no listing, check-in basis) or the parameters named in their docstring;
the operators they call take any Scope.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.labels import GRAIN_FORMATS, long_label, period_key, short_label
from stayledger.functions.money import fmt_money, fmt_number, fmt_tile
from stayledger.model import Scope
from stayledger.operators import ledger_views, reports, scope as scoping
from stayledger.operators.settings import settings
from stayledger.session import new_folder
from stayledger.sources.catalog import save_tables
from stayledger.sources.ledger_io import load_ledger


def monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per month, empty months filled with zeros (no scope, check-in basis)."""
    return reports.period_report(load_ledger(spark, folder), "month")


def yearly(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly measures per calendar year, no gap filling."""
    return reports.period_report(load_ledger(spark, folder), "year")


def summary(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 headline measures over the whole ledger."""
    return reports.summary(load_ledger(spark, folder))


def dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """All report tables in one, from the first to the last date on file."""
    ledger = load_ledger(spark, folder)
    lo, hi = scoping.date_bounds(ledger).first()
    return reports.dashboard(ledger, Scope(lo, hi))


def by_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Headline measures per listing, each bearing every shared expense."""
    return reports.by_listing(load_ledger(spark, folder))


def monthly_by_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report for every listing at once."""
    return reports.monthly_by_listing(load_ledger(spark, folder))


def booking_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Total, paid and unpaid charges per reservation."""
    return ledger_views.booking_costs(load_ledger(spark, folder).booking_charges)


def reservation_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved booking rows."""
    return ledger_views.reservation_ledger(load_ledger(spark, folder), extra=()).select(*ledger_views.LEDGER_COLUMNS)


def bucketed_reservation_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The resolved booking rows, from tables bucketed by booking that are saved in a new database first."""
    tables = save_tables(load_ledger(spark, folder), f"stayledger_{uuid.uuid4().hex}", new_folder(spark, "tables"))
    return ledger_views.reservation_ledger(tables, extra=()).select(*ledger_views.LEDGER_COLUMNS)


def reservation_states(spark: SparkSession, folder: str) -> DataFrame:
    """Payout state, payment state and note flag per booking."""
    return ledger_views.reservation_states(ledger_views.reservation_ledger(load_ledger(spark, folder), extra=()))


def scope_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings checking out from 2024-03-01 to 2024-08-31 on listing 1."""
    scope = Scope(dt.date(2024, 3, 1), dt.date(2024, 8, 31), 1, "end_date")
    rows = ledger_views.reservation_ledger(load_ledger(spark, folder), extra=())
    return scoping.scope_reservations(rows, scope).select("id", "listing_id", "end_date")


def scope_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses dated 2024-03-01 to 2024-08-31 for listing 1, shared ones included."""
    scope = Scope(dt.date(2024, 3, 1), dt.date(2024, 8, 31), 1)
    return scoping.scope_expenses(load_ledger(spark, folder).expenses, scope).select("id", "listing_id", "expense_date")


def scope_presets(spark: SparkSession, folder: str) -> DataFrame:
    """The month, year, ytd, 12m and all ranges as of 2025-06-15, with what each keeps."""
    return scoping.preset_counts(load_ledger(spark, folder), dt.date(2025, 6, 15))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest booking check-in or expense date."""
    return scoping.date_bounds(load_ledger(spark, folder))


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Net of March 2025 against the 31 days before it."""
    return reports.period_comparison(load_ledger(spark, folder), Scope(dt.date(2025, 3, 1), dt.date(2025, 3, 31)))


def report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report with its grand-total row."""
    return reports.report_totals(load_ledger(spark, folder))


def cost_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per charge kind and expense category, largest first."""
    return reports.cost_breakdown(load_ledger(spark, folder)).select("grp", "label", "amount", "paid", "unpaid", "entries", "rank")


def charge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known charge kind: amount, paid, unpaid, entries, bookings."""
    return reports.charge_summary(load_ledger(spark, folder))


def charge_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of the per-kind charge summary with nights and charges per night."""
    return reports.charge_totals(load_ledger(spark, folder))


def charge_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each known kind's share of the known-kind charges, in percent."""
    return reports.charge_share(load_ledger(spark, folder))


def charge_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Charges by month paid, pivoted by kind."""
    return reports.charge_periods(load_ledger(spark, folder), "month", dating="date_paid")


def awaiting_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Receivables by check-out then check-in."""
    return reports.awaiting_payouts(load_ledger(spark, folder))


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The first 60 receivables beside the full list's count and total."""
    ledger = load_ledger(spark, folder)
    rows = ledger_views.reservation_ledger(ledger, extra=()).filter(
        ~F.col("is_cancelled") & ~F.col("payout_received") & (F.col("earnings_awaiting") > 0)
    ).select("id", "end_date", "start_date", F.col("earnings_awaiting").alias("amount"))
    head = reports.top_items(rows, reports.awaiting_order(), 60)
    return head.select("position", "id", "amount", "n_all", "total_all")


def outstanding(spark: SparkSession, folder: str) -> DataFrame:
    """Payables: unpaid charges and expenses, newest first."""
    return reports.outstanding(load_ledger(spark, folder))


def listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reservations per listing."""
    return reports.listing_counts(load_ledger(spark, folder))


def statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct booking statuses in use."""
    return reports.statuses(load_ledger(spark, folder))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five data tables."""
    return reports.table_counts(load_ledger(spark, folder))


def format_money(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of every booking's stored earnings: plain, with currency, and compact."""
    ledger = load_ledger(spark, folder)
    cur = F.broadcast(settings(ledger.meta).select(F.col("currency").alias("_cur")))
    e = F.col("earnings")
    return ledger.reservations.select("id", "earnings").crossJoin(cur).select(
        "id", fmt_number(e, 3).alias("text"), fmt_money(e, F.col("_cur")).alias("money"), fmt_tile(e).alias("tile")
    )


def label_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Long and short labels of every day, month and year holding a check-in."""
    d = load_ledger(spark, folder).reservations.select("start_date").filter(F.col("start_date").isNotNull())
    keys = d.select(
        F.explode(F.array(*[
            F.struct(F.lit(g).alias("grain"), period_key(F.col("start_date"), g).alias("period")) for g in GRAIN_FORMATS
        ])).alias("p")
    ).select("p.*").distinct()

    def by_grain(label) -> "F.Column":
        expr = None
        for g in GRAIN_FORMATS:
            expr = (F.when if expr is None else expr.when)(F.col("grain") == g, label(F.col("period"), g))
        return expr

    return keys.select("grain", "period", by_grain(long_label).alias("long_label"), by_grain(short_label).alias("short_label"))


def summary_scoped(spark: SparkSession, folder: str) -> DataFrame:
    """The headline measures of listing 1 for check-outs, and expenses, from 2024-03-01 to 2024-08-31."""
    return reports.summary(load_ledger(spark, folder), Scope(dt.date(2024, 3, 1), dt.date(2024, 8, 31), 1, "end_date"))


def monthly_check_out(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report by check-out date, with its grand-total row."""
    return reports.report_totals(load_ledger(spark, folder), Scope(basis="end_date"))


def charge_periods_accrual(spark: SparkSession, folder: str) -> DataFrame:
    """Charges by month of check-in, unpaid ones included, with a total row over the known kinds."""
    return reports.charge_periods_with_total(load_ledger(spark, folder), "month", dating="accrual")
