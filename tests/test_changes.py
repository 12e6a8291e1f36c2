"""Bulk change jobs against plain-Python re-enactments of their rules, on the small tables and
the odd-row tables (repeated keys, unknown ids, blank text)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.operators import changes
from stayledger.sources.ledger_io import load_ledger, read_table, write_ledger

SPACE = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def trim_or_none(v):
    if v is None:
        return None
    t = v.strip(SPACE)
    return t or None


def cancelled(status):
    return status is not None and "cancel" in status.lower()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_charge_upsert(spark, folder):
    ledger = load_ledger(spark, folder)
    patches = rows(read_table(spark, folder, "charge_patches"))
    stored = {(c["reservation_id"], c["kind"]): c for c in rows(ledger.booking_charges)}
    ids = {r["id"] for r in rows(ledger.reservations.select("id"))}
    counts = Counter((p["reservation_id"], p["kind"]) for p in patches)
    expected = dict(stored)
    for p in patches:
        k = (p["reservation_id"], p["kind"])
        if counts[k] > 1 or p["reservation_id"] not in ids:
            continue
        s = stored.get(k, {})
        merged = {
            "id": s.get("id"), "reservation_id": k[0], "kind": k[1],
            "amount": p["amount"] if p["amount"] is not None else s.get("amount", Decimal("0.000")),
            "is_paid": p["is_paid"] if p["is_paid"] is not None else s.get("is_paid", False),
            "date_paid": p["date_paid"] if p["set_date_paid"] else s.get("date_paid"),
            "note": p["note"] if p["set_note"] else s.get("note"),
        }
        if merged["amount"] > 0:
            expected[k] = merged
        else:
            expected.pop(k, None)
    res = changes.upsert_charges(ledger.booking_charges, read_table(spark, folder, "charge_patches"), ledger.reservations)
    got = rows(res.table)
    assert len({g["id"] for g in got}) == len(got)
    top = max(c["id"] for c in stored.values())
    got_by_key = {(g["reservation_id"], g["kind"]): g for g in got}
    assert set(got_by_key) == set(expected)
    for k, e in expected.items():
        g = got_by_key[k]
        for f in ("amount", "is_paid", "date_paid", "note"):
            assert g[f] == e[f], (k, f)
        assert g["id"] == e["id"] if e["id"] is not None else g["id"] > top
    refused = sum(1 for p in patches if counts[(p["reservation_id"], p["kind"])] > 1 or p["reservation_id"] not in ids)
    assert res.rejected.count() == refused


def test_payouts_and_booking_notes(spark, folder):
    ledger = load_ledger(spark, folder)
    res = {r["id"]: r for r in rows(ledger.reservations)}
    pay = rows(read_table(spark, folder, "payout_changes"))
    n = Counter(p["id"] for p in pay)
    expected = {i: (r["payout_received"], r["payout_date"]) for i, r in res.items()}
    for p in pay:
        if n[p["id"]] == 1 and p["id"] in res and not cancelled(res[p["id"]]["status"]):
            expected[p["id"]] = (bool(p["received"]) and p["payout_date"] is not None, p["payout_date"])
    got = changes.update_payouts(ledger.reservations, read_table(spark, folder, "payout_changes")).table
    assert {r["id"]: (r["payout_received"], r["payout_date"]) for r in rows(got)} == expected

    notes = rows(read_table(spark, folder, "reservation_note_changes"))
    n = Counter(c["id"] for c in notes)
    want = {i: r["notes"] for i, r in res.items()}
    for c in notes:
        if n[c["id"]] == 1 and c["id"] in res:
            want[c["id"]] = trim_or_none(c["notes"])
    got = changes.update_booking_notes(ledger.reservations, read_table(spark, folder, "reservation_note_changes")).table
    assert {r["id"]: r["notes"] for r in rows(got)} == want


def expense_reason(c):
    if c["amount"] is None or c["amount"] <= 0:
        return "Enter an amount greater than zero"
    if c["expense_date"] is None:
        return "Pick a date for this expense"
    if c["category"] == "Other" and trim_or_none(c["detail"]) is None:
        return 'Say what the "Other" expense was'
    if c["is_paid"] and c["date_paid"] is None:
        return 'Enter the date it was paid, or untick "payment processed"'
    return None


def test_expense_changes(spark, folder):
    ledger = load_ledger(spark, folder)
    stored = {e["id"]: e for e in rows(ledger.expenses)}
    batch = rows(read_table(spark, folder, "expense_changes"))
    checked = rows(changes.validate_expense_saves(read_table(spark, folder, "expense_changes")))
    saves = [c for c in batch if c["op"] == "save"]
    assert sorted(str(expense_reason(c)) for c in saves) == sorted(str(c["reject_reason"]) for c in checked)

    n = Counter(c["id"] for c in batch if c["id"] is not None)
    cols = ("category", "detail", "listing_id", "amount", "expense_date", "date_paid", "is_paid", "note")
    expected = {i: tuple(e[c] for c in cols) for i, e in stored.items()}
    inserted = []
    for c in batch:
        if c["id"] is not None and n[c["id"]] > 1:
            continue
        if c["op"] == "delete":
            expected.pop(c["id"], None)
        elif c["op"] == "save" and expense_reason(c) is None:
            v = dict(c, detail=trim_or_none(c["detail"]), note=trim_or_none(c["note"]), is_paid=bool(c["is_paid"]))
            if c["id"] is None:
                inserted.append(tuple(v[k] for k in cols))
            elif c["id"] in expected:
                expected[c["id"]] = tuple(v[k] for k in cols)
    got = rows(changes.apply_expense_changes(ledger.expenses, read_table(spark, folder, "expense_changes")).table)
    assert len({g["id"] for g in got}) == len(got)
    kept = {g["id"]: tuple(g[c] for c in cols) for g in got if g["id"] in stored}
    assert kept == expected
    assert Counter(tuple(g[c] for c in cols) for g in got if g["id"] not in stored) == Counter(inserted)


def test_side_notes(spark, folder):
    at = dt.datetime(2026, 12, 1, 9, 30)
    ledger = load_ledger(spark, folder)
    stored = {x["id"]: x for x in rows(ledger.notes)}
    batch = rows(read_table(spark, folder, "note_changes"))
    n = Counter(c["id"] for c in batch if c["id"] is not None)
    expected = {i: (x["body"], x["created_at"], x["updated_at"]) for i, x in stored.items()}
    added = []
    for c in batch:
        if c["id"] is None:
            if c["op"] == "save" and trim_or_none(c["body"]):
                added.append(trim_or_none(c["body"]))
            continue
        if n[c["id"]] > 1 or c["id"] not in expected:
            continue
        if c["op"] == "delete":
            del expected[c["id"]]
        elif c["op"] == "save":
            expected[c["id"]] = (c["body"] or "", expected[c["id"]][1], at)
    got = rows(changes.apply_note_changes(ledger.notes, read_table(spark, folder, "note_changes"), at).table)
    assert {g["id"]: (g["body"], g["created_at"], g["updated_at"]) for g in got if g["id"] in stored} == expected
    fresh = [g for g in got if g["id"] not in stored]
    assert sorted(g["body"] for g in fresh) == sorted(added)
    assert all(g["created_at"] == at and g["updated_at"] == at for g in fresh)


def test_upkeep_and_upgrade_is_idempotent(spark, folder):
    from stayledger.session import new_folder

    ledger = load_ledger(spark, folder)
    res = {r["id"]: r for r in rows(ledger.reservations)}
    ch = rows(ledger.booking_charges)
    kept, purged = changes.purge_cancelled_charges(ledger.booking_charges, ledger.reservations)
    assert {r["id"] for r in rows(purged)} == {c["id"] for c in ch if cancelled(res.get(c["reservation_id"], {}).get("status"))}
    _, swept = changes.sweep_nonpositive(ledger)
    ex = rows(ledger.expenses)
    assert Counter(r["source_table"] for r in rows(swept)) == Counter(
        ["booking_charges"] * sum(1 for c in ch if c["amount"] <= 0) + ["expenses"] * sum(1 for e in ex if e["amount"] <= 0)
    )
    upgraded, log = changes.upgrade_ledger(ledger)
    log_rows = rows(log)
    assert len({(r["source_table"], r["source_id"]) for r in log_rows}) == len(log_rows)
    again = write_ledger(upgraded, new_folder(spark, "test-upgrade"))
    _, second = changes.upgrade_ledger(again)
    assert second.count() == 0
    meta = {r["k"]: r["v"] for r in rows(again.meta)}
    assert meta["schema_version"] == "2" and meta["default_drycleaning"] == "20"
    tips_left = [c for c in rows(again.booking_charges) if c["kind"] == "tips"]
    assert all(c["date_paid"] is None for c in tips_left)


def test_restore_refuses_an_incomplete_or_damaged_snapshot(spark, tmp_path):
    from stayledger.sources.ledger_io import verified_ledger
    from tests.conftest import data_root

    ledger = load_ledger(spark, f"{data_root()}/sf0.001")
    partial = str(tmp_path / "partial")
    for name in ("meta", "listings", "reservations"):
        getattr(ledger, name).write.parquet(f"{partial}/{name}.parquet")
    with pytest.raises(ValueError, match="not a complete snapshot"):
        verified_ledger(spark, partial)
    whole = str(tmp_path / "whole")
    write_ledger(ledger, whole)
    assert verified_ledger(spark, whole).reservations.count() == ledger.reservations.count()
    # One amount changes; the number of rows and the files' structure stay as they were.
    dearer = F.when(F.col("id") == ledger.expenses.agg(F.min("id")).first()[0], F.col("amount") + 1).otherwise(F.col("amount"))
    ledger.expenses.withColumn("amount", dearer.cast("decimal(18,3)")).write.mode("overwrite").parquet(f"{whole}/expenses.parquet")
    with pytest.raises(ValueError, match="damaged table: expenses"):
        verified_ledger(spark, whole)
