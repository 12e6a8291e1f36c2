"""Reading and writing a ledger: six Parquet tables in one folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stayledger.model import LEDGER_TABLES, Ledger

MANIFEST_SCHEMA = "table_name string, row_count bigint, checksum decimal(38,0)"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The ledger stored in ``folder`` as ``<table>.parquet``; lazy, nothing is read yet."""
    return Ledger(**{name: read_table(spark, folder, name) for name in LEDGER_TABLES})


def _fingerprint(df: DataFrame) -> list[Column]:
    """The row count of ``df`` and a checksum of its rows that doesn't depend on their order."""
    row = F.xxhash64(*df.columns, F.array(*[F.isnull(c) for c in df.columns]))
    total = F.coalesce(F.sum(row.cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)")
    return [F.count(F.lit(1)).alias("row_count"), total.alias("checksum")]


def write_table(df: DataFrame, folder: str, name: str) -> tuple:
    """Write one table of a ledger to ``folder``; its name, row count and checksum for the manifest."""
    written = Observation()
    df.observe(written, *_fingerprint(df)).write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/{name}.parquet")
    return name, written.get["row_count"], written.get["checksum"]


def write_ledger(ledger: Ledger, folder: str, written: Sequence[tuple] = ()) -> Ledger:
    """Write every table to a new ``folder`` and return the ledger read back from it.

    The folder must be new: a ledger is never written over the one being read. Tables are written
    first and the manifest ``_COMPLETE`` last, so a reader can tell a finished snapshot from a
    partial one. It holds each table's row count and checksum, observed while the rows are written.
    Tables that ``write_table`` put there before are given by what it returned, in ``written``.
    """
    spark = ledger.reservations.sparkSession
    there = {name for name, *_ in written}
    manifest = [*written, *(write_table(df, folder, name) for name, df in ledger.tables().items() if name not in there)]
    spark.createDataFrame(manifest, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_COMPLETE")
    return load_ledger(spark, folder)


def verified_ledger(spark: SparkSession, folder: str) -> Ledger:
    """The ledger of a snapshot folder, once every row of all its tables was read and found as written.

    Raises ValueError, naming the tables, where one is missing, unreadable or damaged.
    """
    try:
        manifest = {r.table_name: (r.row_count, r.checksum) for r in spark.read.parquet(f"{folder}/_COMPLETE").collect()}
    except Exception as exc:
        raise ValueError(f"{folder} is not a complete snapshot") from exc
    if missing := set(LEDGER_TABLES) - set(manifest):
        raise ValueError(f"{folder} lacks tables: {sorted(missing)}")
    for name in LEDGER_TABLES:
        try:
            df = read_table(spark, folder, name)
            found = tuple(df.agg(*_fingerprint(df)).first())
        except Exception as exc:
            raise ValueError(f"{folder} holds an unreadable table: {name}") from exc
        if found != manifest[name]:
            raise ValueError(f"{folder} holds a damaged table: {name}")
    return load_ledger(spark, folder)
