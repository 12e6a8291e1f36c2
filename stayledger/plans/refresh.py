"""Bringing the books up to date in one run: upgrade, imports, change batches and the report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.model import MONEY_SUM, Ledger
from stayledger.operators import changes, reports
from stayledger.operators.reconcile import with_changes
from stayledger.plans.changes import publish
from stayledger.plans.imports import commit_intake, intake, quarantine
from stayledger.session import materialize, new_folder
from stayledger.sources.ledger_io import load_ledger, read_table, write_ledger, write_table


def _highest(*ids: DataFrame) -> int:
    """The highest of the ids in one-column tables, or 0."""
    return max(df.agg(F.max(df.columns[0])).first()[0] or 0 for df in ids)


def _with_payouts_of(earlier: DataFrame, bookings: DataFrame) -> DataFrame:
    """``bookings`` with the payouts that they had in ``earlier``; those not in it have none."""
    before = earlier.select("id", F.col("payout_received").alias("_received"), F.col("payout_date").alias("_date"))
    old = {"payout_received": F.coalesce("_received", F.lit(False)), "payout_date": F.col("_date")}
    return bookings.join(before, "id", "left").select(*[old.get(c, F.col(c)).alias(c) for c in bookings.columns])


def refreshed_ledgers(spark: SparkSession, folder: str) -> dict[str, Ledger]:
    """The ledger after each step of bringing it up to date: upgrade, import, charges, payouts, expenses.

    Each step works on what the one before it left. The resulting ledger goes to a new folder, next
    to the refused files, records and changes with their reasons. Bookings and expenses added on
    the way get ids that no change names, so a change for an unknown id never hits one of them.
    """
    out = new_folder(spark, "ledger_refresh")
    patches, payouts, expense_changes = (
        read_table(spark, folder, name) for name in ("charge_patches", "payout_changes", "expense_changes")
    )
    upgraded, log = changes.upgrade_ledger(load_ledger(spark, folder), ids_above=_highest(expense_changes.select("id")))
    publish(log, out, "upgrade_log")
    # An upgrade leaves the bookings themselves as they are, so they are read on from where they lie.
    upgraded = upgraded.replace(**{name: materialize(getattr(upgraded, name)) for name in ("meta", "booking_charges", "expenses")})

    exports = intake(spark, read_table(spark, folder, "export_files"), upgraded.meta)
    quarantine(exports, out)
    named = _highest(patches.select("reservation_id"), payouts.select("id"))
    # Payout changes only name bookings on file before the import. They join the bookings with what the
    # import writes, so that whole bookings move and are written once; the status after it decides.
    offered = upgraded.replace(reservations=changes.with_payout_change(upgraded.reservations, payouts))
    imported = with_changes(offered, commit_intake(upgraded, exports, ids_above=named).changes, carried=["payout_change"])
    written = write_table(changes.set_payouts(imported.reservations), f"{out}/ledger", "reservations")
    bookings = read_table(spark, f"{out}/ledger", "reservations")
    imported = imported.replace(
        listings=materialize(imported.listings), booking_charges=materialize(imported.booking_charges),
        reservations=_with_payouts_of(upgraded.reservations, bookings),
    )

    charges = changes.upsert_charges(imported.booking_charges, patches, bookings, checked=True)
    expenses = changes.apply_expense_changes(imported.expenses, expense_changes)
    publish(charges.rejected, out, "rejected_charge_patches")
    publish(changes.update_payouts(bookings, payouts).rejected, out, "rejected_payout_changes")
    publish(expenses.rejected, out, "rejected_expense_changes")
    final = write_ledger(
        imported.replace(booking_charges=charges.table, reservations=bookings, expenses=expenses.table), f"{out}/ledger", [written])
    charged = imported.replace(booking_charges=final.booking_charges)
    return {
        "upgrade": upgraded, "import": imported, "charges": charged,
        "payouts": charged.replace(reservations=final.reservations), "expenses": final,
    }


def ledger_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upgrade the ledger, import all export files, apply the charge, payout and expense changes,
    and report monthly profit and loss with its total."""
    return reports.report_totals(refreshed_ledgers(spark, folder)["expenses"])


def profit_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """How much each step of a refresh moved every month's earnings, costs and net profit, and their totals.

    Every state of the ledger counts for the step that made it and against the one after it.
    """
    ledgers = {None: load_ledger(spark, folder), **refreshed_ledgers(spark, folder)}
    steps = list(ledgers)
    figures = ("earnings", "awaiting", "costs", "pending", "net")
    parts = []
    for step, following in zip(steps, [*steps[1:], None]):
        signs = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(sign).alias("sign")) for s, sign in ((step, 1), (following, -1)) if s])
        parts.append(reports.report_totals(ledgers[step]).select("period", *figures, F.inline(signs)))
    moved = reduce(DataFrame.unionByName, parts).groupBy("period", "step").agg(
        *[F.sum(F.col(c) * F.col("sign")).cast(MONEY_SUM).alias(f"{c}_change") for c in figures])
    return moved.filter(reduce(Column.__or__, [F.col(f"{c}_change") != 0 for c in figures]))
