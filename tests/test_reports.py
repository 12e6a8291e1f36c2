"""Report jobs against their reference SQL, on the small tables and the odd-row tables."""

from __future__ import annotations

import pytest

from stayledger.plans import reports, reports_sql
from tests.helpers import assert_same_rows

CASES = [
    (reports.monthly, reports_sql.MONTHLY_PROFIT_SQL),
    (reports.yearly, reports_sql.YEARLY_PROFIT_SQL),
    (reports.summary, reports_sql.HEADLINE_SUMMARY_SQL),
    (reports.by_listing, reports_sql.PER_LISTING_SQL),
    (reports.booking_costs, reports_sql.BOOKING_COSTS_SQL),
    (reports.reservation_ledger, reports_sql.RESERVATION_LEDGER_SQL),
    (reports.reservation_states, reports_sql.BOOKING_STATES_SQL),
    (reports.listing_counts, reports_sql.LISTING_RESERVATION_COUNTS_SQL),
    (reports.statuses, reports_sql.DISTINCT_STATUSES_SQL),
    (reports.table_counts, reports_sql.TABLE_ROW_COUNTS_SQL),
    (reports.date_bounds, reports_sql.DATE_BOUNDS_SQL),
    (reports.awaiting_payouts, reports_sql.RECEIVABLES_SQL),
    (reports.charge_summary, reports_sql.CHARGE_KIND_SUMMARY_SQL),
    (reports.charge_periods, reports_sql.CHARGES_BY_MONTH_PAID_SQL),
    (reports.outstanding, reports_sql.PAYABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


MORE = [
    (reports.scope_reservations, reports_sql.SCOPED_BOOKINGS_SQL),
    (reports.scope_expenses, reports_sql.SCOPED_EXPENSES_SQL),
    (reports.scope_presets, reports_sql.PRESET_COUNTS_SQL),
    (reports.period_comparison, reports_sql.PERIOD_COMPARISON_SQL),
    (reports.charge_totals, reports_sql.CHARGE_TOTALS_SQL),
    (reports.top_items, reports_sql.FIRST_RECEIVABLES_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_more_reports_match_sql(spark, job, sql, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_upkeep_and_console_match_sql(spark, which):
    from stayledger.plans import changes, changes_sql, exports
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(changes.purge_cancelled_charges(spark, folder), folder, changes_sql.CANCELLED_BOOKING_CHARGES_SQL)
    assert_same_rows(changes.sweep_nonpositive(spark, folder), folder, changes_sql.NONPOSITIVE_ROWS_SQL)
    assert_same_rows(changes.reservation_delete(spark, folder), folder, changes_sql.WITHDRAWN_DELETION_SQL)
    assert_same_rows(changes.payout_update(spark, folder), folder, changes_sql.PAYOUTS_AFTER_BATCH_SQL)
    assert_same_rows(exports.sql_views(spark, folder), folder, reports_sql.NET_PER_LISTING_SQL)


def test_report_totals_read_the_bookings_once(spark, sf001):
    from stayledger.operators.reports import report_totals
    from stayledger.sources.ledger_io import load_ledger

    report = report_totals(load_ledger(spark, sf001))
    assert not [f for f in report.inputFiles() if "reservations.parquet" in f]
    total = report.where("period = 'Total'").first()
    assert total.bookings > 0 and total.net == total.earnings - total.costs


def test_kinds_count_a_booking_once_without_keeping_its_sums(spark, tmp_path):
    from stayledger.operators.reports import charge_summary
    from stayledger.sources.ledger_io import load_ledger
    from tests.golden import write_golden

    ledger = load_ledger(spark, write_golden(spark, str(tmp_path / "ledger")))
    twice = charge_summary(ledger.replace(booking_charges=ledger.booking_charges.unionByName(ledger.booking_charges)))
    once = charge_summary(ledger)
    assert [(r.entries, r.bookings) for r in twice.collect()] == [(2 * r.entries, r.bookings) for r in once.collect()]
    assert "distinct" not in twice._jdf.queryExecution().analyzed().toString()
