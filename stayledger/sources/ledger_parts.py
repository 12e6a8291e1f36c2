"""A ledger stored in parts of consecutive bookings, so that an import writes only the parts it touches.

Booking ids grow with time and exports mostly name recent bookings, so most parts of a long history
keep their files from one import to the next. A ledger folder holds the files written for it and
an index that names the folder of every part, also of those that earlier ledgers wrote. The index is
written last: without it there is no new ledger, and the one before stays readable in any case.
"""

from __future__ import annotations

from collections.abc import Set

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayledger.model import LEDGER_TABLES, SCHEMAS, Ledger
from stayledger.operators.reconcile import Changes, with_changes

PART_BOOKINGS = 1_000_000
#: The tables stored in parts, with the column that holds the booking's id. Each other table is one part.
BOOKING_ID = {"reservations": "id", "booking_charges": "reservation_id"}
INDEX_SCHEMA = "table_name string, part bigint, n_rows bigint, path string, part_bookings bigint"


def part_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every part of the ledger in ``folder`` is stored."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/parts.parquet")


def _part(name: str, part_bookings: int) -> Column:
    """The part that a row of table ``name`` belongs to."""
    return F.expr(f"{BOOKING_ID[name]} div {part_bookings}") if name in BOOKING_ID else F.lit(0).cast("bigint")


def _write_parts(df: DataFrame, name: str, folder: str, part_bookings: int) -> list[Row]:
    """Write ``df`` with one subfolder for each part and return their index rows; a part without bookings has none."""
    path, spark, rows = f"{folder}/{name}", df.sparkSession, df.select(*SCHEMAS[name].names)
    if name not in BOOKING_ID:
        rows.write.parquet(path)
        return [Row(name, 0, spark.read.schema(SCHEMAS[name]).parquet(path).count(), path, part_bookings)]
    rows.withColumn("part", _part(name, part_bookings)).repartition("part").write.partitionBy("part").parquet(path)
    written = spark.read.schema("part bigint").parquet(path).groupBy("part").count()
    return [Row(name, part, n_rows, f"{path}/part={part}", part_bookings) for part, n_rows in written.collect()]


def _read_parts(spark: SparkSession, name: str, index: list[Row]) -> DataFrame:
    paths = [row.path for row in index if row.table_name == name]
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


def _write_index(spark: SparkSession, index: list[Row], folder: str) -> None:
    spark.createDataFrame(index, INDEX_SCHEMA).coalesce(1).write.parquet(f"{folder}/parts.parquet")


def write_parted_ledger(ledger: Ledger, folder: str, part_bookings: int = PART_BOOKINGS) -> Ledger:
    """Write the whole of ``ledger`` in parts to a new ``folder`` and return it read back."""
    spark = ledger.reservations.sparkSession
    _write_index(spark, [row for name, df in ledger.tables().items() for row in _write_parts(df, name, folder, part_bookings)], folder)
    return load_parted_ledger(spark, folder)


def load_parted_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The ledger whose index lies in ``folder``."""
    index = part_index(spark, folder).collect()
    return Ledger(**{name: _read_parts(spark, name, index) for name in LEDGER_TABLES})


def _touched(changes: Changes, part_bookings: int) -> dict[str, Set[int]]:
    """The parts of each table that ``changes`` write to."""
    charged = changes.seeded.select("reservation_id").unionByName(changes.purged.select("reservation_id"))
    rows = {"reservations": changes.bookings, "booking_charges": charged, "listings": changes.listings}
    return {name: {r.part for r in df.select(_part(name, part_bookings).alias("part")).distinct().collect()} for name, df in rows.items()}


def write_changed_parts(spark: SparkSession, before: str, changes: Changes, folder: str) -> Ledger:
    """Write the ledger in ``before`` with ``changes`` to a new ``folder``, and return it.

    Only the parts that the changes touch are read and written; the new index takes the others over
    from ``before``, whose files must therefore stay.
    """
    index = part_index(spark, before).collect()
    part_bookings = index[0].part_bookings
    touched = _touched(changes, part_bookings)
    affected = [row for row in index if row.part in touched.get(row.table_name, ())]
    after = with_changes(Ledger(**{name: _read_parts(spark, name, affected) for name in LEDGER_TABLES}), changes)
    new = [row for name, parts in touched.items() if parts for row in _write_parts(getattr(after, name), name, folder, part_bookings)]
    _write_index(spark, [row for row in index if row not in affected] + new, folder)
    return load_parted_ledger(spark, folder)
