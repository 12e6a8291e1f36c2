"""Bulk change jobs over a ledger folder and its change batches.

Each job reads the ledger and one change table from the folder, applies the batch, writes the
new table(s) and the refused changes (with their reason) into a fresh folder under the shared
checkpoint directory, and returns the documented result read back from what was written. The
input folder is never written to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.model import SCHEMA_VERSION
from stayledger.operators import changes
from stayledger.operators.settings import settings
from stayledger.session import new_folder
from stayledger.sources.ledger_io import load_ledger, read_table, verified_ledger, write_ledger


def publish(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as ``<folder>/<name>.parquet`` and return it read back."""
    path = f"{folder}/{name}.parquet"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def charge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the charge patches; returns the whole new booking_charges table."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "charge_upsert")
    res = changes.upsert_charges(ledger.booking_charges, read_table(spark, folder, "charge_patches"), ledger.reservations)
    publish(res.rejected, out, "rejected_charge_patches")
    return publish(res.table, out, "booking_charges")


def charge_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every charge patch merged with its stored charge and validated, with its warning."""
    ledger = load_ledger(spark, folder)
    return changes.validate_charge_patches(read_table(spark, folder, "charge_patches"), ledger.booking_charges)


def charge_apply_default(spark: SparkSession, folder: str) -> DataFrame:
    """Reprice the charges named by the patch batch to the current defaults."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "charge_apply_default")
    table, report = changes.apply_charge_defaults(
        ledger.booking_charges, read_table(spark, folder, "charge_patches"), ledger.reservations, ledger.meta
    )
    publish(table, out, "booking_charges")
    return report


def reservation_charge_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Charge slots of the uncancelled bookings the patch batch names, against current defaults."""
    ledger = load_ledger(spark, folder)
    return changes.charge_slots(ledger.booking_charges, read_table(spark, folder, "charge_patches"), ledger.reservations, ledger.meta)


def charge_toggle_optional(spark: SparkSession, folder: str) -> DataFrame:
    """Switch dry cleaning on or off for the bookings the patch batch names once."""
    ledger = load_ledger(spark, folder)
    patches = read_table(spark, folder, "charge_patches").filter(F.col("kind") == "drycleaning")
    once, _ = changes.split_repeated_keys(patches, ["reservation_id", "kind"])
    toggles = once.select("reservation_id", (F.col("amount").isNull() | (F.col("amount") > 0)).alias("on"))
    out = new_folder(spark, "charge_toggle_optional")
    table, report = changes.toggle_optional_charges(ledger.booking_charges, toggles, ledger.reservations, ledger.meta)
    publish(table, out, "booking_charges")
    return report


def payout_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the payout changes; returns every booking's payout flag and date."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "payout_update")
    res = changes.update_payouts(ledger.reservations, read_table(spark, folder, "payout_changes"))
    publish(res.rejected, out, "rejected_payout_changes")
    return publish(res.table, out, "reservations").select("id", "payout_received", "payout_date")


def reservation_notes_update(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the booking note changes; returns every booking's notes."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "reservation_notes_update")
    res = changes.update_booking_notes(ledger.reservations, read_table(spark, folder, "reservation_note_changes"))
    publish(res.rejected, out, "rejected_note_changes")
    return publish(res.table, out, "reservations").select("id", "notes")


def reservation_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete every booking whose status is exactly 'Request withdrawn', with its charges."""
    ledger = load_ledger(spark, folder)
    doomed = ledger.reservations.filter(F.col("status") == "Request withdrawn").select("id")
    after = changes.delete_reservations(ledger, doomed)
    out = new_folder(spark, "reservation_delete")
    res = publish(after.reservations, out, "reservations")
    ch = publish(after.booking_charges, out, "booking_charges")

    def counts(name: str, before: DataFrame, now: DataFrame) -> DataFrame:
        b = before.agg(F.count(F.lit(1)).alias("_b"))
        n = now.agg(F.count(F.lit(1)).alias("remaining"))
        return b.crossJoin(n).select(
            F.lit(name).alias("table_name"), (F.col("_b") - F.col("remaining")).cast("bigint").alias("deleted"),
            F.col("remaining").cast("bigint"),
        )

    return counts("reservations", ledger.reservations, res).unionByName(counts("booking_charges", ledger.booking_charges, ch))


def expense_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every expense save with its first failing rule, text trimmed."""
    return changes.validate_expense_saves(read_table(spark, folder, "expense_changes"))


def expense_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the expense saves and deletes; returns the whole new expenses table."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "expense_apply")
    res = changes.apply_expense_changes(ledger.expenses, read_table(spark, folder, "expense_changes"))
    publish(res.rejected, out, "rejected_expense_changes")
    return publish(res.table, out, "expenses")


def notes_apply(spark: SparkSession, folder: str, at: dt.datetime | None = None) -> DataFrame:
    """Apply the side-note changes, stamped with one instant; returns the whole notes table."""
    at = at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "notes_apply")
    res = changes.apply_note_changes(ledger.notes, read_table(spark, folder, "note_changes"), at)
    publish(res.rejected, out, "rejected_note_changes")
    return publish(res.table, out, "notes")


def purge_cancelled_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every charge of a cancelled booking; returns the purged rows."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "purge_cancelled_charges")
    kept, purged = changes.purge_cancelled_charges(ledger.booking_charges, ledger.reservations)
    publish(kept, out, "booking_charges")
    return purged.select("id", "reservation_id", "kind", "amount", "is_paid")


def sweep_nonpositive(spark: SparkSession, folder: str) -> DataFrame:
    """Remove charges and expenses without a positive amount; returns what went."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "sweep_nonpositive")
    after, swept = changes.sweep_nonpositive(ledger)
    publish(after.booking_charges, out, "booking_charges")
    publish(after.expenses, out, "expenses")
    return swept


def reclassify_tips(spark: SparkSession, folder: str) -> DataFrame:
    """Move legacy tips into expenses on a ledger older than schema version 2."""
    ledger = load_ledger(spark, folder)
    out = new_folder(spark, "reclassify_tips")
    after, moved, stuck = changes.reclassify_tips(ledger)
    moved = publish(moved, out, "moved_tips")
    publish(stuck, out, "quarantined_tips")
    publish(after.booking_charges, out, "booking_charges")
    publish(after.expenses, out, "expenses")
    due = settings(ledger.meta).first()["schema_version"] < SCHEMA_VERSION
    publish(changes.complete_settings(ledger.meta) if due else ledger.meta, out, "meta")
    return moved


def ledger_upgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade the ledger into a new folder; returns one row per removed or moved row."""
    upgraded, log = changes.upgrade_ledger(load_ledger(spark, folder))
    out = new_folder(spark, "ledger_upgrade")
    log = publish(log, out, "upgrade_log")
    write_ledger(upgraded, f"{out}/ledger")
    return log


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the six tables to a new folder, restore from it and upgrade; returns row counts."""
    base = new_folder(spark, "snapshot")
    write_ledger(load_ledger(spark, folder), f"{base}/backup")
    restored = verified_ledger(spark, f"{base}/backup")
    upgraded, _ = changes.upgrade_ledger(restored)
    live = write_ledger(upgraded, f"{base}/restored")
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in live.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
