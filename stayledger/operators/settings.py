"""Ledger settings as a one-row DataFrame, and the shared definition of a cancelled booking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import parse_amount
from stayledger.model import CHARGE_KINDS, DEFAULT_SETTINGS


def is_cancelled(status: Column) -> Column:
    """A booking is cancelled when its status holds 'cancel' in any case; NULL is not."""
    return F.coalesce(F.lower(status).contains("cancel"), F.lit(False))


def settings(meta: DataFrame) -> DataFrame:
    """One row: every known setting as text (defaults filled in), the charge defaults as
    DECIMAL(24,6) parsed like export money, and ``schema_version`` as an integer (1 when
    missing or not an integer).

    The row is built by a grouped pivot over ``meta``, so it stays inside the plan and can
    be broadcast: it always has exactly one row.
    """
    known = [k for k, _ in DEFAULT_SETTINGS] + ["schema_version"]
    wide = meta.filter(F.col("k").isin(known)).groupBy().pivot("k", known).agg(F.first("v"))
    cols = [F.coalesce(F.col(f"`{k}`"), F.lit(v)).alias(k) for k, v in DEFAULT_SETTINGS]
    version = F.coalesce(F.trim(F.col("schema_version")).try_cast("int"), F.lit(1))
    row = wide.select(*cols, F.when(version < 1, 1).otherwise(version).alias("schema_version"))
    return row.select(
        "*",
        *[parse_amount(F.col(kind.setting)).alias(f"rate_{kind.key}") for kind in CHARGE_KINDS],
    )
