"""The ordered batch import against a brute-force, file-by-file re-enactment in plain Python.

The Spark job commits a folder of export files as one per-booking fold. The reference here
applies the files one at a time, each planned against the ledger the previous ones left, and
the two must agree on every record's action, every file's four counts and every final booking.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from stayledger.model import EXPORT_OWNED_FIELDS
from stayledger.plans import imports
from stayledger.sources.ledger_io import load_ledger, read_table
from stayledger.streaming.import_stream import booking_outcome

SPACE = "\t\n\x0b\x0c\r \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def trim(v):
    return "" if v is None else str(v).strip(SPACE)


def cancelled(status):
    return status is not None and "cancel" in status.lower()


def words(v):
    return [w for w in trim(v).lower().split() if w]


def shortened(new, old):
    a, b = words(new), words(old)
    return 0 < len(a) < len(b) and all(w in b for w in a)


def differs(field, old, new):
    if field == "earnings":
        return abs((old or Decimal(0)) - (new or Decimal(0))) >= Decimal("0.0005")
    if field in ("adults", "children", "infants", "nights"):
        return (old or 0) != (new or 0)
    if field in ("start_date", "end_date", "booked_date"):
        return old != new
    return trim(old) != trim(new)


def replay(staged, order, ledger_rows, rates):
    listings = {r["id"]: r["name"] for r in ledger_rows["listings"]}
    book, charges = {}, defaultdict(list)
    key_of = {}
    for r in ledger_rows["reservations"]:
        k = (listings[r["listing_id"]], r["confirmation_code"])
        book[k] = {f: r[f] for f in EXPORT_OWNED_FIELDS}
        key_of[r["id"]] = k
    for c in ledger_rows["booking_charges"]:
        if c["reservation_id"] in key_of:
            charges[key_of[c["reservation_id"]]].append(c["amount"])
    by_file = defaultdict(list)
    for s in staged:
        by_file[s["path"]].append(s)
    actions, counts = {}, {}
    for path in order:
        seen, new, changed = set(), [], []
        for s in sorted(by_file[path], key=lambda x: x["line"]):
            if s["reject"] is not None:
                actions[(path, s["line"])] = "rejected"
                continue
            k = (s["listing_name"], s["confirmation_code"])
            if k in seen:
                actions[(path, s["line"])] = "repeated"
                continue
            seen.add(k)
            rec = {f: s[f] for f in EXPORT_OWNED_FIELDS}
            cur = book.get(k)
            if cur is None:
                actions[(path, s["line"])] = "new"
                new.append((k, rec))
                continue
            if (rec["guest_name"] is None and trim(cur["guest_name"])) or shortened(rec["guest_name"], cur["guest_name"]):
                rec["guest_name"] = cur["guest_name"]
            if rec["contact"] is None and trim(cur["contact"]):
                rec["contact"] = cur["contact"]
            if any(differs(f, cur[f], rec[f]) for f in EXPORT_OWNED_FIELDS):
                actions[(path, s["line"])] = "changed"
                changed.append((k, rec))
            else:
                actions[(path, s["line"])] = "unchanged"
        seeded = 0
        for k, rec in new:
            book[k] = rec
            if not cancelled(rec["status"]):
                n = rec["nights"] or 0
                amounts = [(rates["watchman"] * n if n > 0 else Decimal(0)), rates["water"], rates["fruits"]]
                amounts = [a.quantize(Decimal("0.001")) for a in amounts if a > 0]
                charges[k] = amounts
                seeded += len(amounts)
        for k, rec in changed:
            book[k] = rec
        purged = 0
        for k, b in book.items():
            if cancelled(b["status"]) and charges.get(k):
                purged += len(charges[k])
                charges[k] = []
        counts[path] = (len(new), seeded, len(changed), purged)
    return actions, counts, book, charges


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_ordered_commit_matches_file_by_file_replay(spark, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    ledger = load_ledger(spark, folder)
    files = read_table(spark, folder, "export_files")
    at = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    it = imports.intake(spark, files, ledger.meta, at)
    order_df = imports.file_order(it.checks, files)
    commit = imports.commit_folder(spark, ledger, files, at=at)

    staged = [r.asDict() for r in it.staged.collect()]
    order = [r["path"] for r in order_df.orderBy("file_order").collect()]
    ledger_rows = {t: [r.asDict() for r in getattr(ledger, t).collect()] for t in ("listings", "reservations", "booking_charges")}
    rates = {"watchman": Decimal(2), "water": Decimal(1), "fruits": Decimal(3)}
    meta = {r["k"]: r["v"] for r in ledger.meta.collect()}
    for key, name in (("watchman", "watchman_rate"), ("water", "default_water"), ("fruits", "default_fruits")):
        if meta.get(name) is not None:
            rates[key] = Decimal(meta[name])
    actions, counts, book, charges = replay(staged, order, ledger_rows, rates)

    got_actions = {(r["path"], r["line"]): r["action"] for r in commit.actions.collect()}
    assert got_actions == actions
    got_counts = {r["path"]: (r["inserted"], r["seeded"], r["updated"], r["purged"]) for r in commit.counts.collect()}
    assert got_counts == counts

    outcome = {(r["listing_name"], r["confirmation_code"]): r.asDict() for r in booking_outcome(commit.ledger).collect()}
    assert set(outcome) == set(book)
    for k, b in book.items():
        o = outcome[k]
        for f in ("status", "guest_name", "contact", "start_date", "end_date", "nights", "earnings", "currency"):
            assert o[f] == b[f], (k, f, o[f], b[f])
        assert o["charges"] == len(charges.get(k, [])), k
        assert o["charge_total"] == sum(charges.get(k, []), Decimal(0)), k


def test_committing_a_file_again_changes_nothing(spark, sf001):
    from pyspark.sql import functions as F

    from stayledger.session import new_folder
    from stayledger.sources.ledger_io import write_ledger

    ledger = load_ledger(spark, sf001)
    files = read_table(spark, sf001, "export_files")
    first = imports.commit_folder(spark, ledger, files)
    last = first.counts.orderBy(F.col("file_order").desc()).first()["path"]
    again = imports.commit_folder(
        spark, write_ledger(first.ledger, new_folder(spark, "test-recommit")), files.filter(F.col("path") == last)
    )
    totals = again.counts.groupBy().sum("inserted", "seeded", "updated", "purged").collect()[0]
    assert tuple(totals) == (0, 0, 0, 0)


def test_guest_name_follows_thousands_of_files(spark):
    """One booking whose made-up guest name is spelled anew in every file."""
    from stayledger.operators.reconcile import with_guest_in_force

    names = [("Ann Lee {0}", "Ann Lee", "lee  ANN", " ", None, "Bo {0}")[i % 6] for i in range(20_000)]
    names = [n and n.format(i // 12) for i, n in enumerate(names)]
    rows = [("Alder", "K1", i + 1, n, "Ann B Lee", 1) for i, n in enumerate(names)] + [("Birch", "K1", 1, "Ann", None, None)]
    versions = spark.createDataFrame(
        rows, "listing_name string, confirmation_code string, file_order int, guest_name string, s_guest_name string, reservation_id bigint"
    )
    expected, name = {}, "Ann B Lee"
    for i, new in enumerate(names):
        expected[i + 1] = name
        if trim(new) and not shortened(new, name):
            name = new
    got = with_guest_in_force(versions).where("listing_name = 'Alder'").collect()
    assert {r.file_order: r.v_guest_name for r in got} == expected
    # Bookings lie together once sorted; following their names joins and deals them no further.
    assert "Join" not in with_guest_in_force(versions)._jdf.queryExecution().optimizedPlan().toString()
