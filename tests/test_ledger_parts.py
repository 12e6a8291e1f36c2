"""A ledger in parts: imports give the same ledger as without parts, and leave untouched parts' files alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayledger.operators.reconcile import Changes
from stayledger.plans import imports
from stayledger.sources.ledger_io import load_ledger, read_table
from stayledger.sources.ledger_parts import load_parted_ledger, part_index, write_changed_parts, write_parted_ledger
from tests.golden import write_golden
from tests.helpers import rows_of


def same_tables(a, b) -> None:
    for name, df in a.tables().items():
        left, right = df.drop("imported_at"), getattr(b, name).drop("imported_at")
        assert sorted(rows_of(left), key=repr) == sorted(rows_of(right, left.columns), key=repr), name


def test_import_writes_touched_parts_only(spark, tmp_path):
    folder, before, after = write_golden(spark, str(tmp_path / "plain")), str(tmp_path / "before"), str(tmp_path / "after")
    ledger = write_parted_ledger(load_ledger(spark, folder), before, part_bookings=2)
    same_tables(load_ledger(spark, folder), ledger)
    commit = imports.commit_folder(spark, ledger, read_table(spark, folder, "export_files"))
    result = write_changed_parts(spark, before, commit.changes, after)
    same_tables(commit.ledger, result)

    # Bookings 1 to 4 are on file. The import cancels booking 2, whose charges go, and adds bookings 5 and 6,
    # each at a new listing.
    # Bookings 2 and 3 share part 1.
    index = {(r.table_name, r.part): (r.n_rows, r.path.startswith(after)) for r in part_index(spark, after).collect()}
    assert {k: v for k, v in index.items() if k[0] in ("reservations", "listings", "expenses")} == {
        ("reservations", 0): (1, False), ("reservations", 1): (2, True), ("reservations", 2): (2, True), ("reservations", 3): (1, True),
        ("listings", 0): (5, True), ("expenses", 0): (3, False)}
    assert index["booking_charges", 0] == (3, False) and ("booking_charges", 1) not in index


def test_no_changes_write_no_parts(spark, tmp_path):
    folder, before, after = write_golden(spark, str(tmp_path / "plain")), str(tmp_path / "before"), str(tmp_path / "after")
    ledger = write_parted_ledger(load_ledger(spark, folder), before)
    changes = imports.commit_folder(spark, ledger, read_table(spark, folder, "export_files")).changes
    none = Changes(**{name: df.limit(0) for name, df in changes.tables().items()})
    same_tables(ledger, write_changed_parts(spark, before, none, after))
    assert part_index(spark, after).where(F.startswith("path", F.lit(after))).isEmpty()


def test_empty_ledger(spark, tmp_path):
    folder, before = write_golden(spark, str(tmp_path / "plain")), str(tmp_path / "before")
    ledger = load_ledger(spark, folder)
    empty = ledger.replace(**{name: df.limit(0) for name, df in ledger.tables().items() if name != "meta"})
    parted = write_parted_ledger(empty, before)
    same_tables(empty, parted)
    commit = imports.commit_folder(spark, parted, read_table(spark, folder, "export_files"))
    same_tables(commit.ledger, write_changed_parts(spark, before, commit.changes, str(tmp_path / "after")))


@pytest.mark.parametrize("part_bookings", [500, 1_000_000])
def test_job_counts_every_row(spark, sf001, part_bookings):
    parts = imports.import_in_parts(spark, sf001, part_bookings)
    rows = {r.table_name: r.n for r in parts.groupBy("table_name").agg(F.sum("n_rows").alias("n")).collect()}
    counts = imports.import_commit(spark, sf001).agg(*[F.sum(c).alias(c) for c in ("inserted", "seeded", "purged")]).first()
    ledger = load_ledger(spark, sf001)
    assert rows["reservations"] == ledger.reservations.count() + counts.inserted
    assert rows["booking_charges"] == ledger.booking_charges.count() + counts.seeded - counts.purged
