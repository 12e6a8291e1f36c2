"""CSV files read back equal to their report; the import stream survives a restart."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stayledger.operators import sheets
from stayledger.plans import exports, imports
from stayledger.session import new_folder
from stayledger.sources.csv_sink import write_csv
from stayledger.sources.ledger_io import load_ledger, read_table
from stayledger.streaming import import_stream
from stayledger.streaming.import_stream import booking_outcome, commits, ledger_after, run_import_stream


def read_back(folder: str) -> list[list[str]]:
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        text = open(part, encoding="utf-8", newline="").read()
        assert text.startswith("\ufeff")
        text = text[1:]
        if not text:
            continue
        assert "\n" not in text.replace("\r\n", "")
        rows = list(csv.reader(io.StringIO(text, newline="")))
        out.append(rows)
    return out


def test_csv_files_read_back_equal(spark, tmp_path):
    # Made-up rows with the awkward characters a spreadsheet export must survive.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "two\nlines", None, dt.date(2026, 1, 2)), ("  pad  ", "", "cr\r\nlf", "x", None)],
        "c1 string, c2 string, c3 string, c4 string, d date",
    )
    path = str(tmp_path / "out")
    records = [r.record for r in write_csv(df.repartition(2), path, df.columns, ["One", "Two", "Three", "Four", "Date"]).collect()]
    files = read_back(path)
    header = files[0][0]
    assert header == ["One", "Two", "Three", "Four", "Date"]
    data = [row for rows in files for row in rows[1:]]
    assert sorted(map(tuple, data)) == sorted([
        ("a,b", 'say "hi"', "two\r\nlines", "", "2026-01-02"), ("  pad  ", "", "cr\r\nlf", "x", ""),
    ])
    assert '"a,b","say ""hi""","two\r\nlines",,2026-01-02' in records


def test_expense_export_file_matches_the_sheet(spark):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    out = new_folder(spark, "test-csv") + "/Expenses"
    sheet = sheets.export_expenses(load_ledger(spark, folder))
    exports.write_sheet(sheet, "expenses", out, order=[F.col("expense_date").desc()])
    files = read_back(out)
    assert all(rows[0] == list(sheets.TITLES["expenses"].values()) for rows in files)
    data = sorted(tuple(r) for rows in files for r in rows[1:])
    want = sorted(
        (str(r.expense_date), r.category, r.detail, r.listing, f"{r.amount:.3f}", r.payment_processed,
         "" if r.date_paid is None else str(r.date_paid), r.note.replace("\r\n", "\n").replace("\n", "\r\n"))
        for r in sheet.collect()
    )
    assert data == want


def test_stream_restart_gives_the_batch_result(spark, tmp_path):
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    files = read_table(spark, folder, "export_files")
    landing = str(tmp_path / "landing")
    # Export rows land in three drops; the stream is stopped after the first and restarted.
    ordered = files.orderBy("received_at", "path").withColumn("_n", F.monotonically_increasing_id())
    paths = [r.path for r in ordered.select("path").collect()]
    drops = [paths[:2], paths[2:4], paths[4:]]
    state = new_folder(spark, "test-stream")
    files.filter(F.col("path").isin(drops[0])).coalesce(1).write.parquet(f"{landing}/drop-0")
    run_import_stream(spark, f"{landing}/*", folder, state)
    for i, drop in enumerate(drops[1:], start=1):
        files.filter(F.col("path").isin(drop)).coalesce(1).write.parquet(f"{landing}/drop-{i}")
    streamed = booking_outcome(run_import_stream(spark, f"{landing}/*", folder, state))

    batch = imports.commit_folder(spark, load_ledger(spark, folder), files, by_arrival=True)
    want = booking_outcome(batch.ledger)
    cols = want.columns
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


def outcome(ledger):
    return sorted(map(str, booking_outcome(ledger).collect()))


def test_every_file_is_a_commit_that_survives_a_crash(spark, tmp_path, monkeypatch):
    """Files land in two drops; the first run of the second dies after writing its changes, before its records."""
    from tests.conftest import data_root

    folder = f"{data_root()}/sf0.001"
    files = read_table(spark, folder, "export_files")
    paths = [r.path for r in files.orderBy("received_at", "path").collect()]
    landing, state = str(tmp_path / "landing"), new_folder(spark, "test-stream")
    files.filter(F.col("path").isin(paths[:3])).coalesce(1).write.parquet(f"{landing}/drop-0")
    run_import_stream(spark, f"{landing}/*", folder, state, snapshot_after=2)

    files.filter(F.col("path").isin(paths[2:])).coalesce(1).write.parquet(f"{landing}/drop-1")
    before = outcome(ledger_after(spark, folder, state))
    def lost(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as crash:
        crash.setattr(import_stream, "_append", lost)
        with pytest.raises(StreamingQueryException):
            run_import_stream(spark, f"{landing}/*", folder, state)
    assert outcome(ledger_after(spark, folder, state)) == before

    streamed = run_import_stream(spark, f"{landing}/*", folder, state)
    records = commits(spark, state).collect()
    assert sorted(r.path for r in records) == sorted(paths)
    numbered = sorted((r.commit, r.path) for r in records if r.commit)
    assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
    batch = imports.commit_folder(spark, load_ledger(spark, folder), files, by_arrival=True)
    assert outcome(streamed) == outcome(batch.ledger)
    assert {r.path: (r.inserted, r.seeded, r.updated, r.purged) for r in records if r.commit} == {r.path: tuple(r[2:]) for r in batch.counts.collect()}

    middle = len(numbered) // 2
    first_half = files.filter(F.col("path").isin([p for _, p in numbered[:middle]]))
    assert outcome(ledger_after(spark, folder, state, middle)) == outcome(imports.commit_folder(spark, load_ledger(spark, folder), first_half, by_arrival=True).ledger)


def test_bundle_counts_the_rows_it_writes(spark, tmp_path):
    from tests.golden import write_golden

    folder = write_golden(spark, str(tmp_path / "ledger"))
    found = {r.report: r.row_count for r in exports.report_bundle(spark, folder, dt.date(2026, 5, 1)).collect()}
    assert found == {
        "Summary": exports.export_summary(spark, folder).count(), "Monthly": 3, "Yearly": 1, "Reservations": 4, "Booking charges": 5,
        "Charges by day": 3, "Charges by month": 3, "Charges by year": 2, "Expenses": 3,
        "Cost breakdown": exports.export_cost_breakdown(spark, folder).count(), "Side notes": 0,
    }


def test_sheets_of_charges_share_one_total(spark, tmp_path):
    from tests.golden import write_golden

    ledger = load_ledger(spark, write_golden(spark, str(tmp_path / "ledger")))
    bundle = exports.bundle_sheets(ledger, dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc))
    for grain in ("day", "month", "year"):
        sheet = bundle[f"Charges by {grain}"][0]
        assert sheet._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
        assert sorted(map(str, sheet.collect())) == sorted(map(str, sheets.export_charge_periods(ledger, grain).collect()))


def test_only_rendered_records_are_sorted(spark, tmp_path):
    df = spark.range(50).selectExpr("id % 7 * 10 + id % 10 n", "concat('row ', id) name", "repeat('x', 100) unused")
    records = write_csv(df, str(tmp_path / "out"), ["name"], ["Name"], [F.col("n").desc(), F.col("name")])
    assert [r.record for r in records.collect()] == [r.name for r in df.orderBy(F.desc("n"), "name").collect()]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Sort ") < plan.index("AS record")
