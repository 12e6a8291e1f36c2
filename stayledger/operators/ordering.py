"""Positions in a total order, computed without pulling a list into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.model import MONEY_SUM
from stayledger.session import materialize


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", running: dict[str, str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order`` (which must be a total order).

    ``running`` maps money columns to the names of their running totals in that order, the row
    itself included.

    A window without a partition would move every row into one task. Instead the rows are
    range-partitioned by the sort, each row takes its index inside its partition, and a
    tiny table of per-partition row counts and sums (one row per partition, so broadcast is
    safe) gives each partition its offset. The sorted rows are checkpointed to the shared
    checkpoint folder first so both uses see the very same partitioning.
    """
    cols, running = df.columns, running or {}
    ranked = materialize(
        df.orderBy(*order).select(*cols, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    sums = {c: F.sum(c).alias(f"_sum_{c}") for c in running}
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), *sums.values()).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_before_{c}") for c in running],
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    so_far = Window.partitionBy("_part").orderBy("_mono").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.join(F.broadcast(offsets), "_part").select(
        *cols, (F.col("_offset") + local + F.lit(1)).cast("bigint").alias(name),
        *[(F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(so_far), F.lit(0))).cast(MONEY_SUM).alias(total) for c, total in running.items()],
    )


def asc_nulls_first(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def desc_nulls_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()
