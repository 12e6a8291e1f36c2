"""The jobs that check the books: against reference SQL, and on small ledgers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.operators import changes
from stayledger.plans import audit, audit_sql, imports, refresh, reports
from stayledger.sources.ledger_io import load_ledger, read_table
from tests.conftest import data_root
from tests.golden import write_golden
from tests.helpers import assert_same_rows, rows_of

JOBS = {
    "cash_book": audit_sql.CASH_BOOK_SQL, "ledger_check": audit_sql.BROKEN_RULES_SQL, "occupancy": audit_sql.OCCUPANCY_SQL,
    "settings_change": audit_sql.CHARGES_OFF_DEFAULT_SQL,
}


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, job, size):
    folder = os.path.join(data_root(), size)
    assert_same_rows(getattr(audit, job)(spark, folder), folder, JOBS[job])


def test_cash_book_by_hand(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "ledger"))
    book = audit.cash_book(spark, folder).orderBy("position").collect()
    assert [(r.source, r.source_id, float(r.amount), float(r.balance)) for r in book] == [
        ("charge", 2, -1, -1), ("charge", 1, -6, -7), ("payout", 1, 300, 293), ("expense", 1, -10, 283),
        ("expense", 3, -12.25, 270.75), ("charge", 4, -4, 266.75)]
    assert book[-1].balance == reports.summary(spark, folder).first().net


def test_occupancy_by_hand(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "ledger"))
    found = rows_of(audit.occupancy(spark, folder).orderBy("period"))
    assert found == [(1, "2026-01", 31, 2, 0, round(2 / 31, 6)), (1, "2026-02", 28, 1, 0, round(1 / 28, 6)), (1, "2026-03", 31, 2, 0, round(2 / 31, 6))]


def test_saved_settings_keep_the_others(spark):
    meta = spark.createDataFrame([("currency", "JD"), ("watchman_rate", "2"), ("revenue_basis", "start_date")], "k string, v string")
    new = spark.createDataFrame([("currency", " \t"), ("watchman_rate", "٢٠٫ JD"), ("default_water", "(1.50)")], "k string, v string")
    saved = changes.save_settings(meta, new)
    want = {"currency": "JD", "watchman_rate": "20", "default_water": "-1.5", "revenue_basis": "start_date"}
    assert dict(map(tuple, saved.collect())) == want
    assert dict(map(tuple, changes.save_settings(saved, new).collect())) == want


def test_profit_bridge_adds_up(spark):
    folder = os.path.join(data_root(), "sf0.001")
    steps = refresh.profit_bridge(spark, folder).collect()
    figures = ("earnings", "awaiting", "costs", "pending", "net")
    moved = {}
    for r in steps:
        assert r.net_change == r.earnings_change - r.costs_change
        if r.step == "payouts":
            assert r.costs_change == r.pending_change == 0
        if r.step in ("charges", "expenses"):
            assert r.earnings_change == r.awaiting_change == 0
        moved[r.period] = [a + r[f"{c}_change"] for a, c in zip(moved.get(r.period, [0] * 5), figures)]

    def totals(df):
        return {r.period: [r[c] for c in figures] for r in df.collect()}

    before, after = totals(reports.report_totals(spark, folder)), totals(refresh.ledger_refresh(spark, folder))
    for period in before.keys() | after.keys():
        change = [b - a for a, b in zip(before.get(period, [0] * 5), after.get(period, [0] * 5))]
        assert moved.get(period, [0] * 5) == change
    assert {r.step for r in steps} == {"upgrade", "import", "charges", "payouts", "expenses"}


# Made-up exports: the file of 1 March arrives after that of 1 April.
def export(day, received, guest, adults, nights="2", code="K2"):
    body = f"Code,Status,Guest,# of adults,Check-in,Check-out,# of nights,Booked,Property,Payout\n{code},Confirmed,{guest},{adults},2026-03-10,2026-03-12,{nights},2026-02-01,Alder,150.5\n"
    return f"exports/{day}/stays.csv", dt.datetime.fromisoformat(received), body


def with_exports(spark, folder, rows):
    write_golden(spark, folder, with_import=False)
    spark.createDataFrame(rows, "path string, received_at timestamp, body string").write.parquet(f"{folder}/export_files.parquet")
    return folder


def test_late_export_sets_fields_back(spark, tmp_path):
    rows = [export("2026-04-01", "2026-04-02", "Robin", 4), export("2026-03-01", "2026-04-20", "Robin", 3), export("2026-02-01", "2026-04-21", "Kim", 1, code="N9")]
    folder = with_exports(spark, str(tmp_path / "late"), rows)
    assert [tuple(r) for r in imports.import_setbacks(spark, folder).collect()] == [("Alder", "K2", "adults", "3", "4")]
    in_time = with_exports(spark, str(tmp_path / "in-time"), [export("2026-03-01", "2026-03-02", "Robin", 3), export("2026-04-01", "2026-04-02", "Robin", 4)])
    assert imports.import_setbacks(spark, in_time).collect() == []


def test_history_shows_the_value_that_was_stored(spark, tmp_path):
    """Stored adults are unknown; the first file says 0, which changes nothing, the second 2."""
    folder = with_exports(spark, str(tmp_path / "history"), [export("2026-03-01", "2026-03-02", "Robin", 0), export("2026-04-01", "2026-04-02", "Robin", 2)])
    ledger = load_ledger(spark, folder)
    unknown = ledger.replace(reservations=ledger.reservations.withColumn("adults", F.lit(None).cast("int")))
    edits = imports.commit_folder(spark, unknown, read_table(spark, folder, "export_files")).edits
    assert [(r.path, r.field, r.old_value, r.new_value) for r in edits.collect()] == [("exports/2026-04-01/stays.csv", "adults", "—", "2")]
