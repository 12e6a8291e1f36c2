"""What an import can't use, the review of its plan, and reports by check-out and check-in, on hand-worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from stayledger.operators import cleaning
from stayledger.plans import imports, reports
from stayledger.session import new_folder
from stayledger.sources.csv_sink import cell_text
from stayledger.sources.ledger_io import read_table
from stayledger.streaming import import_stream
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_long_numbers_neither_stop_an_import_nor_vanish(spark, golden):
    cells = ["7" * 16, "7" * 19, "7" * 40, "12.5"]
    body = "Code,Check-in,Check-out,Property,Payout,# of adults\n" + "".join(
        f"N{k},2026-01-0{k + 1},2026-01-09,Alder,{cell},{'9' * 12 if k == 3 else 2}\n" for k, cell in enumerate(cells)
    )
    files = spark.createDataFrame([("a.csv", dt.datetime(2026, 1, 1), body)], "path string, received_at timestamp, body string")
    it = imports.intake(spark, files, read_table(spark, golden, "meta"))
    assert [float(r.earnings) for r in it.staged.orderBy("line").collect()] == [0, 0, 0, 12.5]
    out = new_folder(spark, "quarantine")
    imports.quarantine(it, out)
    unfit = spark.read.parquet(f"{out}/unfit_cells.parquet").orderBy("line").collect()
    assert [(r.path, r.line, r.cell) for r in unfit] == [
        ("a.csv", 2, f"earnings: {cells[0]}"), ("a.csv", 3, f"earnings: {cells[1]}"), ("a.csv", 4, f"earnings: {cells[2]}"),
        ("a.csv", 5, "adults: " + "9" * 12),
    ]


def test_plan_review_lists_every_skipped_record(spark, golden):
    rows = imports.import_plan_review(spark, golden).orderBy("line").collect()
    assert [(r.line, r.section, r.position, r.reason, r.n_all) for r in rows] == [
        (2, "unchanged", 1, "no change", 2), (5, "unchanged", 2, "repeated in this file", 2),
        (6, "unreadable", 1, "no confirmation code", 2), (7, "unreadable", 2, 'unreadable start date "soon"', 2),
    ]


def test_months_by_check_out(spark, golden):
    rows = {r.period: float(r.earnings) for r in reports.monthly_check_out(spark, golden).collect()}
    assert rows == {"2026-01": 0, "2026-02": 300, "2026-03": 0, "Total": 300}


def test_charges_by_check_in_with_total(spark, golden):
    rows = {r.period: [float(x) for x in r[1:]] for r in reports.charge_periods_accrual(spark, golden).collect()}
    assert rows == {
        "2026-01": [6, 1, 3, 0, 10, 7, 3, 3], "2026-03": [4, 0, 0, 20, 24, 4, 20, 2], "Total": [10, 1, 3, 20, 34, 11, 23, 5],
    }


def test_instants_are_written_in_utc(spark):
    row = spark.createDataFrame([(dt.datetime(2026, 7, 1, 12, 0, 0, 123456, dt.timezone.utc),)], "at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Amman")
    try:
        assert row.select(cell_text(row, "at")).first()[0] == "2026-07-01T12:00:00.123456Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unreadable_stream_log_stops_the_batch(spark, tmp_path):
    assert import_stream.commits(spark, str(tmp_path)).count() == 0
    (tmp_path / "commits").mkdir()
    (tmp_path / "commits" / "part-0.parquet").write_text("damaged for the test")
    with pytest.raises(Exception):
        import_stream.commits(spark, str(tmp_path)).collect()


def test_date_order_may_use_every_record(spark):
    cells = spark.createDataFrame([("a", k + 2, "01/02/2026" if k < 9 else "31/01/2026", "") for k in range(10)],
                                  "path string, line int, raw_start_date string, raw_end_date string")
    assert cleaning.date_order(cells, None).first().day_first
    assert not cleaning.date_order(cells, 5).first().day_first
