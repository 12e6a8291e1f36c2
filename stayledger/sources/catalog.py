"""A ledger as tables of a catalogue database, with bookings and their charges bucketed by booking.

Reports join every booking with the sum of its charges. Over plain files Spark shuffles both tables
for that, on each run. Bucketed tables are shuffled once, when they are saved.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from stayledger.model import LEDGER_TABLES, Ledger
from stayledger.sources.ledger_parts import BOOKING_ID


def save_tables(ledger: Ledger, database: str, folder: str, buckets: int | None = None) -> Ledger:
    """Save ``ledger`` as tables of a new ``database``, their files in a new ``folder``; returns it read from there.

    Each table has one file per bucket, sorted by booking. Choose ``buckets`` so that one bucket of
    bookings fits a task; the default is the session's number of shuffle partitions.
    """
    spark = ledger.reservations.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE `{database}`")
    for name, df in ledger.tables().items():
        if key := BOOKING_ID.get(name):
            writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        else:
            writer = df.write
        writer.format("parquet").option("path", f"{folder}/{name}").saveAsTable(f"`{database}`.{name}")
    return ledger_tables(spark, database)


def ledger_tables(spark: SparkSession, database: str) -> Ledger:
    """The ledger saved in ``database``."""
    return Ledger(**{name: spark.table(f"`{database}`.{name}") for name in LEDGER_TABLES})
