"""Hand-worked values on the golden ledger and the golden import file."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.model import Scope
from stayledger.operators import reports, search
from stayledger.operators.ledger_views import reservation_ledger
from stayledger.plans import exports, imports
from stayledger.plans import reports as report_jobs
from stayledger.sources.ledger_io import load_ledger, read_table
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def f(v):
    return None if v is None else round(float(v), 6)


def test_resolved_rows(spark, golden):
    rows = {r.id: r for r in reservation_ledger(load_ledger(spark, golden)).collect()}
    assert [f(rows[i].net) for i in (1, 2, 3, 4)] == [293, -4, 0, 0]
    assert [f(rows[i].net_after_pending) for i in (1, 2, 3, 4)] == [290, 126.5, 0, 0]
    assert [f(rows[i].per_night) for i in (1, 2, 3, 4)] == [100, 75.25, 0, 0]


def test_summary(spark, golden):
    s = report_jobs.summary(spark, golden).first()
    assert (s.bookings, s.cancelled, s.nights, s.awaiting_count, s.expense_count) == (3, 1, 5, 2, 3)
    assert [f(getattr(s, c)) for c in ("earnings", "awaiting", "earnings_eligible", "booking_costs", "expenses", "deducted",
                                       "pending", "committed", "net", "net_after_pending")] == [
        300, 150.5, 450.5, 11, 22.25, 33.25, 28, 61.25, 266.75, 389.25]
    assert [round(getattr(s, c), 6) for c in ("margin", "per_night", "net_per_night", "avg_booking")] == [
        0.889167, 90.1, 53.35, 150.166667]


def test_monthly_fills_the_gap(spark, golden):
    m = {r.period: r for r in report_jobs.monthly(spark, golden).collect()}
    assert list(m) == ["2026-01", "2026-02", "2026-03"]
    assert [(f(m[p].net), f(m[p].pending)) for p in m] == [(283, 3), (0, 0), (-16.25, 25)]


def test_monthly_on_check_out(spark, golden):
    m = {r.period: r for r in reports.period_report(load_ledger(spark, golden), "month", Scope(basis="end_date")).collect()}
    assert [f(m[p].net) for p in ("2026-01", "2026-02", "2026-03")] == [-10, 293, -16.25]
    assert sum(r.bookings for r in m.values()) == 2


def test_period_comparison(spark, golden):
    r = reports.period_comparison(load_ledger(spark, golden), Scope(dt.date(2026, 3, 1), dt.date(2026, 3, 31))).first()
    assert (r.prev_from, r.prev_to) == (dt.date(2026, 1, 29), dt.date(2026, 2, 28))
    assert (f(r.net_now), f(r.net_before)) == (-16.25, 293)
    assert round(r.change_pct, 1) == -105.5 and r.direction == "down"


def test_by_listing_bears_shared_expenses(spark, golden):
    got = {r.name: f(r.net) for r in report_jobs.by_listing(spark, golden).collect()}
    assert got == {"Alder": 279, "Birch": -22.25, "Cedar": -10}


def test_cost_breakdown_order(spark, golden):
    rows = sorted(report_jobs.cost_breakdown(spark, golden).collect(), key=lambda r: r["rank"])
    assert [(r.label, f(r.amount)) for r in rows] == [
        ("Dry cleaning", 20), ("Other — Paint", 12.25), ("Watchman profit", 10), ("Gas Bill", 10),
        ("Other — Keys", 5), ("Fruits", 3), ("Water bottles", 1)]


def test_charge_summary_totals_and_shares(spark, golden):
    share = {r.kind: r.share_pct for r in report_jobs.charge_share(spark, golden).collect()}
    assert share == {"watchman": 29.4, "water": 2.9, "fruits": 8.8, "drycleaning": 58.8}
    t = report_jobs.charge_totals(spark, golden).first()
    assert f(t.amount) == 34 and t.per_night == 6.8


def test_charges_by_month_paid(spark, golden):
    got = {r.period: (f(r.watchman), f(r.water)) for r in report_jobs.charge_periods(spark, golden).collect()}
    assert got == {"2026-01": (0, 1), "2026-02": (6, 0), "2026-04": (4, 0)}


def test_receivables_payables_and_bounds(spark, golden):
    aw = report_jobs.awaiting_payouts(spark, golden).collect()
    assert [(r.confirmation_code, f(r.amount)) for r in aw] == [("K2", 150.5)]
    b = report_jobs.date_bounds(spark, golden).first()
    assert (b.lo, b.hi) == (dt.date(2026, 1, 15), dt.date(2026, 3, 20))
    out = sorted(report_jobs.outstanding(spark, golden).collect(), key=lambda r: r.position)
    assert [(r.what, r.date, f(r.amount)) for r in out] == [
        ("Dry cleaning", dt.date(2026, 3, 10), 20), ("Other — Keys", dt.date(2026, 3, 2), 5),
        ("Fruits", dt.date(2026, 1, 30), 3)]


@pytest.mark.parametrize("state,expected", [("due", {1, 2}), ("paid", set())])
def test_cost_states(spark, golden, state, expected):
    rows = search.search_reservations(reservation_ledger(load_ledger(spark, golden)), search.BookingFilter(cost=state))
    assert {r.id for r in rows.collect()} == expected


@pytest.mark.parametrize("state,expected", [("received", {1, 3}), ("awaiting", {2, 4})])
def test_payout_states(spark, golden, state, expected):
    rows = search.search_reservations(reservation_ledger(load_ledger(spark, golden)), search.BookingFilter(payout=state))
    assert {r.id for r in rows.collect()} == expected


def test_golden_import(spark, golden):
    ledger = load_ledger(spark, golden)
    files = read_table(spark, golden, "export_files")
    c = imports.commit_folder(spark, ledger, files)
    actions = {r.line: r.action for r in c.actions.collect()}
    assert actions == {2: "unchanged", 3: "changed", 4: "new", 5: "repeated", 6: "rejected", 7: "rejected", 8: "new"}
    counts = c.counts.first()
    assert (counts.inserted, counts.seeded, counts.updated, counts.purged) == (2, 3, 1, 2)
    summary = imports.import_summary(spark, golden).first()
    assert (summary.total, summary.new, summary.changed, summary.unchanged, summary.unreadable) == (7, 2, 1, 2, 2)
    impact = imports.import_cancel_impact(spark, golden).first()
    assert (impact.bookings, impact.charges, f(impact.charge_total), f(impact.paid_total)) == (1, 2, 24, 4)
    nights = imports.import_nights_changed(spark, golden).collect()
    assert [(r.old_nights, r.new_nights) for r in nights] == [(2, 3)]
    k1 = c.ledger.reservations.filter((F.col("confirmation_code") == "K1") & (F.col("listing_id") == 1)).first()
    assert (k1.guest_name, k1.contact) == ("Sam Lee Noor", "555-0101")
    k5 = c.ledger.reservations.filter(F.col("confirmation_code") == "K5").first()
    assert (k5.start_date, k5.nights, k5.currency, k5.earnings) == (dt.date(2026, 4, 5), 2, "$", Decimal("1200.500"))
    k7 = c.ledger.reservations.filter(F.col("confirmation_code") == "K7").first()
    assert (k7.nights, k7.currency, k7.earnings) == (0, "JD", Decimal("-20.000"))
    names = {r.name for r in c.ledger.listings.collect()}
    assert {"Dune", "Unknown listing"} <= names
    rejects = {r.line: r.reason for r in imports.import_rejects(spark, golden).collect()}
    assert rejects == {6: "no confirmation code", 7: 'unreadable start date "soon"'}


def test_dashboard_sections_and_totals(spark, golden):
    rows = sorted(report_jobs.dashboard(spark, golden).collect(), key=lambda r: (r.section, r.position))
    got = {s: [(r.position, r.label, f(r.net), f(r.recorded), f(r.paid), f(r.pending)) for r in rows if r.section == s]
           for s in ("monthly", "yearly", "charges")}
    assert got["monthly"] == [
        (1, "2026-01", 283, None, 17, 3), (2, "2026-02", 0, None, 0, 0), (3, "2026-03", -16.25, None, 16.25, 25),
        (4, "Total", 266.75, None, 33.25, 28)]
    assert got["yearly"] == [(1, "2026", 266.75, None, 33.25, 28), (2, "All", 266.75, None, 33.25, 28)]
    assert [line[3:] for line in got["charges"]] == [(10, 10, 0), (1, 1, 0), (3, 0, 3), (20, 0, 20), (34, 11, 23)]
    assert [(r.label, f(r.net)) for r in rows if r.section == "listings"] == [("Alder", 279), ("Birch", -22.25), ("Cedar", -10)]
    costs = [r for r in rows if r.section == "costs"]
    assert len(costs) == 8 and costs[0].label == "Dry cleaning"
    assert (costs[-1].label, costs[-1].entries, f(costs[-1].recorded), costs[-1].nights) == ("Total", None, 61.25, None)


def test_import_history_lists_edits(spark, golden):
    rows = imports.import_history(spark, golden).collect()
    assert {(r.line, r.confirmation_code, r.field, r.old_value, r.new_value) for r in rows} == {
        (3, "K2", "status", "Confirmed", "Cancelled by host"), (3, "K2", "guest_name", "Robin", "Rob"),
        (3, "K2", "end_date", "2026-03-12", "2026-03-13"), (3, "K2", "nights", "2", "3")}


def test_import_previews(spark, golden):
    kept = {r.line: tuple(r[2:]) for r in imports.import_preserve_detail(spark, golden).collect()}
    assert kept == {2: ("Sam Lee Noor", "555-0101", True, True), 3: ("Rob", None, False, False)}
    diffs = {(r.line, r.field, r.label, r.old_value, r.new_value) for r in imports.import_field_diff(spark, golden).collect()}
    assert diffs == {
        (3, "status", "Status", "Confirmed", "Cancelled by host"), (3, "guest_name", "Guest", "Robin", "Rob"),
        (3, "end_date", "Check-out", "2026-03-12", "2026-03-13"), (3, "nights", "Nights", "2", "3")}
    new = {r.confirmation_code: (r.listing_name, r.nights, f(r.earnings), r.currency, f(r.seeded_total)) for r in imports.import_new_preview(spark, golden).collect()}
    assert new == {"K5": ("Dune", 2, 1200.5, "$", 8), "K7": ("Unknown listing", 0, -20, "JD", 0)}
    listings = {tuple(r) for r in imports.listing_upsert(spark, golden).collect()}
    assert listings == {(1, "Alder", False), (2, "Birch", False), (3, "Cedar", False), (4, "Dune", True), (5, "Unknown listing", True)}


def test_summary_of_one_listing_in_march(spark, golden):
    s = reports.summary(load_ledger(spark, golden), Scope(dt.date(2026, 3, 1), dt.date(2026, 3, 31), 1, "end_date")).first()
    assert (s.bookings, s.cancelled, s.nights, s.expense_count) == (1, 0, 2, 1)
    assert [f(s[c]) for c in ("earnings", "awaiting", "booking_costs", "unpaid_booking", "expenses", "unpaid_expenses", "net", "net_after_pending")] == [
        0, 150.5, 4, 20, 0, 5, -4, 121.5]


def test_summary_and_charge_sheets(spark, golden):
    rows = {r.item: r.value for r in exports.export_summary(spark, golden).collect()}
    assert (rows["Currency"], rows["Nights"], rows["Earnings in bank"], rows["Deducted — total"]) == ("JD", "5", "300.000", "33.250")
    assert (rows["Net profit"], rows["Margin %"], rows["Pending — total (not deducted)"], rows["Avg per booking"]) == ("266.750", "88.9", "28.000", "150.167")
    columns = ("watchman_profit", "water_bottles", "fruits", "dry_cleaning", "entries", "total", "paid", "unpaid")
    assert {r.period: [f(r[c]) for c in columns] for r in exports.export_charge_periods(spark, golden).collect()} == {
        "Jan 2026": [6, 1, 3, 0, 3, 10, 7, 3], "Mar 2026": [4, 0, 0, 20, 2, 24, 4, 20], "Total": [10, 1, 3, 20, 5, 34, 11, 23]}
