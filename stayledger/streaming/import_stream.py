"""Continuous import: reservation export files committed to the ledger as they land.

A Structured Streaming query reads export files from a landing location and commits each one in
arrival order (received_at, then path) against the ledger the earlier files left, exactly as the
batch import does. The state folder holds

* ``changes``: per micro-batch, what its files write to the ledger, each row marked with its file;
* ``commits``: one record per file, all records of a micro-batch appearing in one step;
* ``snapshots``: the whole ledger, written anew once enough commits have gathered.

Only what a commit record names is ever read, so a half-written batch doesn't count. A file with a
record is never applied again, whether a crashed batch is replayed or the streaming checkpoint is
lost. The ledger as any file left it can be read back. Late files are applied when they arrive.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.model import Ledger
from stayledger.operators.reconcile import Changes, with_changes
from stayledger.plans.imports import commit_folder
from stayledger.sources.ledger_io import load_ledger, write_ledger

EXPORT_ROW_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
# A file that the import refuses gets a record too, without a commit number or counts.
COMMIT_SCHEMA = "path string, commit bigint, inserted bigint, seeded bigint, updated bigint, purged bigint, changes string, committed_at timestamp"
SNAPSHOT_SCHEMA = "commit bigint, ledger string"
SNAPSHOT_AFTER = 1000


def export_rows(spark: SparkSession, source: str, source_format: str = "rows", max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of (path, received_at, body).

    ``rows``: Parquet files holding export rows already (a folder or a glob).
    ``files``: raw CSV files landing in a folder, one row each, with the file's own path and its
    modification time as ``received_at``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_format == "rows":
        return reader.schema(EXPORT_ROW_SCHEMA).parquet(source)
    raw = reader.option("wholetext", True).text(source)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def _records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records at ``path``. Only a table that doesn't exist yet is empty; any other failure to
    read it stops the batch, which would otherwise start again from the base ledger."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _append(records: DataFrame, path: str) -> None:
    """Add ``records`` as one file, so that all of them appear at once."""
    records.coalesce(1).write.mode("append").parquet(path)


def commits(spark: SparkSession, state: str) -> DataFrame:
    """One record per file that the stream has taken in, with its commit number and four counts."""
    return _records(spark, f"{state}/commits", COMMIT_SCHEMA)


def ledger_after(spark: SparkSession, base_ledger: str, state: str, commit: int | None = None) -> Ledger:
    """The ledger as the file with number ``commit`` left it; by default, as the last one did.

    Reads the latest snapshot not after that file, and the changes since.
    """
    upto = F.lit(True) if commit is None else F.col("commit") <= commit
    start = _records(spark, f"{state}/snapshots/log", SNAPSHOT_SCHEMA).filter(upto).orderBy(F.desc("commit")).first()
    ledger, since = (load_ledger(spark, start.ledger), start.commit) if start else (load_ledger(spark, base_ledger), 0)
    # One folder per micro-batch since the snapshot.
    wanted = upto & (F.col("commit") > since)
    folders = [row.changes for row in commits(spark, state).filter(wanted).select("changes").distinct().collect()]
    if not folders:
        return ledger
    tables = {name: spark.read.parquet(*(f"{folder}/{name}.parquet" for folder in folders)) for name in Changes.__annotations__}
    return with_changes(ledger, Changes(**{
        name: table.filter(wanted).withColumnRenamed("commit", "file_order") for name, table in tables.items()
    }))


def commit_batch(spark: SparkSession, batch: DataFrame, base_ledger: str, state: str, snapshot_after: int = SNAPSHOT_AFTER) -> None:
    """Commit the files of one micro-batch that have no record yet."""
    done = commits(spark, state)
    files = batch.join(done.select("path"), "path", "left_anti")
    if files.isEmpty():
        return
    last = done.agg(F.max("commit")).first()[0] or 0
    number = (F.lit(last) + F.col("file_order")).cast("bigint").alias("commit")
    result = commit_folder(spark, ledger_after(spark, base_ledger, state), files, by_arrival=True)
    folder = f"{state}/changes/{last + 1:012d}-{uuid.uuid4().hex[:8]}"
    for name, table in result.changes.tables().items():
        table.select(number, *[c for c in table.columns if c != "file_order"]).write.parquet(f"{folder}/{name}.parquet")
    counts = result.counts.select("path", number, "inserted", "seeded", "updated", "purged", F.lit(folder).alias("changes"))
    records = files.select("path").distinct().join(counts, "path", "left").withColumn("committed_at", F.lit(dt.datetime.now(dt.timezone.utc)))
    _append(records, f"{state}/commits")
    _snapshot(spark, base_ledger, state, snapshot_after)


def _snapshot(spark: SparkSession, base_ledger: str, state: str, snapshot_after: int) -> None:
    """Write the whole ledger once ``snapshot_after`` files were committed since it last was."""
    last = commits(spark, state).agg(F.max("commit")).first()[0] or 0
    since = _records(spark, f"{state}/snapshots/log", SNAPSHOT_SCHEMA).agg(F.max("commit")).first()[0] or 0
    if last - since >= snapshot_after:
        folder = f"{state}/snapshots/{last:012d}-{uuid.uuid4().hex[:8]}"
        write_ledger(ledger_after(spark, base_ledger, state), folder)
        _append(spark.createDataFrame([(last, folder)], SNAPSHOT_SCHEMA), f"{state}/snapshots/log")


def run_import_stream(spark: SparkSession, source: str, base_ledger: str, state: str, *, source_format: str = "rows",
                      available_now: bool = True, max_files_per_trigger: int | None = None, snapshot_after: int = SNAPSHOT_AFTER) -> Ledger:
    """Run the import stream from ``source``, keeping its commits under ``state``.

    With ``available_now`` the query processes everything that has landed and stops (a
    scheduled run); otherwise it keeps running until stopped. Returns the latest ledger.
    """
    stream = export_rows(spark, source, source_format, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _: commit_batch(spark, df, base_ledger, state, snapshot_after))
        .option("checkpointLocation", f"{state}/checkpoint")
        .queryName(f"stayledger_import_{uuid.uuid4().hex[:8]}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return ledger_after(spark, base_ledger, state)


def booking_outcome(ledger: Ledger) -> DataFrame:
    """One row per booking of a ledger with its stored fields and its charges' count and total."""
    names = ledger.listings.select(F.col("id").alias("listing_id"), F.col("name").alias("listing_name"))
    ch = ledger.booking_charges.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("charge_total")
    )
    r = ledger.reservations.join(names, "listing_id").join(ch, F.col("id") == F.col("reservation_id"), "left")
    return r.select(
        "listing_name", "confirmation_code", "status", "guest_name", "contact", "start_date", "end_date", "nights",
        "earnings", "currency",
        F.coalesce(F.col("charges"), F.lit(0)).cast("bigint").alias("charges"),
        F.coalesce(F.col("charge_total"), F.lit(0)).cast("decimal(38,3)").alias("charge_total"),
    )
