"""Jobs that check the books of a ledger folder: each takes (spark, folder) and returns its findings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators import audit, changes
from stayledger.plans.changes import publish
from stayledger.session import new_folder
from stayledger.sources.ledger_io import load_ledger

# Settings saved by default: new rates for the watchman and dry cleaning, the currency and its decimals.
NEW_SETTINGS = {"watchman_rate": "2.500", "default_drycleaning": "٢٢ JD", "currency": " USD ", "decimals": "2"}


def cash_book(spark: SparkSession, folder: str) -> DataFrame:
    """Every payout, charge and expense that really moved, in order, with the running balance."""
    return audit.cash_book(load_ledger(spark, folder))


def ledger_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row that breaks a rule of the ledger, once per rule."""
    return audit.broken_rules(load_ledger(spark, folder))


def occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """How full each listing was in every month, and on how many nights it was booked twice."""
    return audit.occupancy(load_ledger(spark, folder))


def settings_change(spark: SparkSession, folder: str, settings: Mapping[str, str] = NEW_SETTINGS) -> DataFrame:
    """Save ``settings`` into a new settings table; every recorded charge that then differs from its
    default. No charge is repriced."""
    ledger = load_ledger(spark, folder)
    changed = spark.createDataFrame(list(settings.items()), "k string, v string")
    meta = publish(changes.save_settings(ledger.meta, changed), new_folder(spark, "settings_change"), "meta")
    return changes.charges_off_default(ledger.booking_charges, ledger.reservations, meta)
