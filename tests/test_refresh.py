"""The whole update run on the golden ledger, with figures worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from stayledger.plans import refresh
from stayledger.session import shared_dir
from tests.golden import write_golden

PATCH = "reservation_id bigint, kind string, amount decimal(18,3), is_paid boolean, set_date_paid boolean, date_paid date, set_note boolean, note string"
EXPENSE_CHANGE = ("op string, id bigint, category string, detail string, listing_id bigint, amount decimal(18,3), "
                  "expense_date date, date_paid date, is_paid boolean, note string")


def test_refresh_applies_every_step_in_order(spark, tmp_path):
    """Bookings 5 and 6 and expense 4 don't exist when their changes are written, so no row added on the way may take those ids."""
    folder, day = write_golden(spark, str(tmp_path / "ledger")), dt.date(2026, 2, 5)
    tables = {
        "charge_patches": spark.createDataFrame(
            [(1, "fruits", None, True, True, day, False, None), (2, "fruits", Decimal(5), True, True, day, False, None),
             (5, "water", Decimal(50), True, True, day, False, None)], PATCH),
        "payout_changes": spark.createDataFrame([(5, True, day), (6, True, day)], "id bigint, received boolean, payout_date date"),
        "expense_changes": spark.createDataFrame(
            [("save", None, "Gas Bill", None, None, Decimal(7), dt.date(2026, 4, 2), day, True, None),
             ("save", 4, "Gas Bill", None, None, Decimal(90), dt.date(2026, 4, 2), day, True, None),
             ("delete", 2, *[None] * 8)], EXPENSE_CHANGE),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")

    rows = {r.period: r for r in refresh.ledger_refresh(spark, folder).collect()}
    total = rows["Total"]
    assert (total.earnings, total.awaiting) == (300, Decimal("1200.5"))
    assert (total.booking_costs, total.booking_pending) == (10, 8)
    assert (total.expenses, total.expenses_pending, total.net) == (Decimal("29.25"), 0, Decimal("260.75"))
    assert (rows["2026-04"].awaiting, rows["2026-04"].expenses) == (Decimal("1200.5"), 7)


def test_refresh_writes_whole_bookings_once_and_still_tells_payouts_before_and_after(spark, tmp_path):
    folder, day = write_golden(spark, str(tmp_path / "ledger")), dt.date(2026, 2, 5)
    stored = {r.id: (r.payout_received, r.payout_date) for r in spark.read.parquet(f"{folder}/reservations.parquet").collect()}
    spark.createDataFrame([], PATCH).write.parquet(f"{folder}/charge_patches.parquet")
    spark.createDataFrame([(1, False, None), (2, True, day)], "id bigint, received boolean, payout_date date").write.parquet(f"{folder}/payout_changes.parquet")
    spark.createDataFrame([], EXPENSE_CHANGE).write.parquet(f"{folder}/expense_changes.parquet")
    runs = Path(shared_dir(spark).removeprefix("file:")) / "stayledger" / "ledger_refresh"
    earlier = set(runs.glob("*"))

    states = refresh.refreshed_ledgers(spark, folder)
    paid = {step: {r.id: (r.payout_received, r.payout_date) for r in ledger.reservations.collect()} for step, ledger in states.items()}
    assert {i: paid["import"][i] for i in stored} == stored
    assert paid["payouts"] == paid["import"] | {1: (False, None)}, "the import cancels booking 2"
    [run] = set(runs.glob("*")) - earlier
    assert [p.parent.name for p in run.rglob("reservations.parquet")] == ["ledger"]
