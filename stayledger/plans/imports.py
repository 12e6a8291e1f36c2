"""Import jobs over a folder holding the ledger and its ``export_files`` table.

Reading, profiling, header mapping, cleaning and classification of reservation exports, and
the ordered commit of a whole folder of files into a new ledger folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.functions.money import currency_of, parse_amount
from stayledger.model import EXPORT_OWNED_FIELDS, Ledger
from stayledger.operators import cleaning, reconcile
from stayledger.operators.ordering import with_position
from stayledger.operators.settings import is_cancelled, settings
from stayledger.plans.changes import publish
from stayledger.session import materialize, new_folder
from stayledger.sources import exports
from stayledger.sources.ledger_io import load_ledger, read_table, write_ledger
from stayledger.sources.ledger_parts import PART_BOOKINGS, part_index, write_changed_parts, write_parted_ledger


class Intake:
    """Everything read from one batch of export files, before any ledger is consulted.

    Each stage is built on first use, so a job that only needs the split records never pays
    for cleaning. The split records, the file checks and the staged rows are each written once
    to the shared checkpoint folder: they feed many branches downstream, and cutting the lineage
    there keeps plans small and survives lost executors.
    """

    def __init__(self, spark: SparkSession, files: DataFrame, meta: DataFrame, at: dt.datetime | None = None):
        self.spark, self.files, self.meta = spark, files, meta
        self.at = at or dt.datetime.now(dt.timezone.utc)

    @cached_property
    def profile(self) -> DataFrame:
        return exports.profile_files(self.files)

    @cached_property
    def records(self) -> DataFrame:
        return materialize(exports.read_records(self.files))

    @cached_property
    def positions(self) -> DataFrame:
        return exports.header_positions(self.records)

    @cached_property
    def checks(self) -> DataFrame:
        return exports.check_files(self.files, self.records, self.positions)

    @cached_property
    def cells(self) -> DataFrame:
        return exports.field_cells(self.records, self.positions, self.checks)

    @cached_property
    def staged(self) -> DataFrame:
        staged = materialize(cleaning.stage(self.cells, settings(self.meta).select("currency")))
        return cleaning.stamp_run(staged, self.at)


def intake(spark: SparkSession, files: DataFrame, meta: DataFrame, at: dt.datetime | None = None) -> Intake:
    """Profile, split, map and check the files, and stage every data record of the good ones."""
    return Intake(spark, files, meta, at)


def _intake(spark: SparkSession, folder: str) -> Intake:
    return intake(spark, read_table(spark, folder, "export_files"), read_table(spark, folder, "meta"))


def csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every export file as numbered records of text cells."""
    return _intake(spark, folder).records


def csv_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: delimiter, byte-order mark and line-ending style."""
    return _intake(spark, folder).profile


def csv_header_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's canonical fields and their header positions."""
    return _intake(spark, folder).positions


def csv_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files with no data record or a missing required column, and the good ones."""
    return _intake(spark, folder).checks


def clean_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record's earnings cell as an exact number."""
    cells = _intake(spark, folder).cells
    return cells.select("path", "line", F.col("raw_earnings").alias("raw"), parse_amount(F.col("raw_earnings")).alias("amount"))


def extract_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record's currency token, else the ledger's currency."""
    meta = read_table(spark, folder, "meta")
    cells = _intake(spark, folder).cells.crossJoin(F.broadcast(settings(meta).select(F.col("currency").alias("_cur"))))
    return cells.select(
        "path", "line", F.col("raw_earnings").alias("raw"),
        F.coalesce(currency_of(F.col("raw_earnings")), F.col("_cur")).alias("currency"),
    )


def detect_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each good file writes numeric dates day first."""
    return cleaning.date_order(_intake(spark, folder).cells, cleaning.DATE_SAMPLE)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every data record's check-in, check-out and booked dates."""
    return cleaning.with_dates(_intake(spark, folder).cells).select("path", "line", "start_date", "end_date", "booked_date")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _intake(spark, folder).staged.filter(F.col("reject").isNull())


def derive_nights(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record's nights."""
    return _accepted(spark, folder).select("path", "line", "nights")


def normalize_reservations(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record as a typed staging row."""
    return _accepted(spark, folder).select(*cleaning.STAGED_COLUMNS)


def _rejected(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reject").isNotNull()).select("path", "line", F.col("reject").alias("reason"), "raw")


def quarantine(it: Intake, out: str) -> DataFrame:
    """Write what an import can't use under ``out``: rejected records, cells whose numbers are too
    long to be stored, and refused files with their missing fields. Returns the rejected records."""
    publish(it.checks.filter(F.col("status") != "ok"), out, "refused_files")
    publish(it.staged.filter(F.size("unfit") > 0).select("path", "line", F.explode("unfit").alias("cell")), out, "unfit_cells")
    return publish(_rejected(it.staged), out, "rejected_records")


def import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records without a code or with an unreadable check-in, with reason and raw text."""
    return quarantine(_intake(spark, folder), new_folder(spark, "import_rejects"))


def import_plan_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that an import would skip, numbered per file and section beside the section's count."""
    staged = _intake(spark, folder).staged
    firsts = cleaning.first_of_key(staged.filter(F.col("reject").isNull()))
    alone = reconcile.match_alone(
        firsts.filter(F.col("line") == F.col("first_line")).drop("first_line"), reconcile.stored_bookings(load_ledger(spark, folder))
    )

    def unchanged(rows: DataFrame, reason: str) -> DataFrame:
        return rows.select("path", "line", F.lit("unchanged").alias("section"), F.lit(reason).alias("reason"), F.col("confirmation_code").alias("raw"))

    listed = (
        _rejected(staged).select("path", "line", F.lit("unreadable").alias("section"), "reason", "raw")
        .unionByName(unchanged(firsts.filter(F.col("line") > F.col("first_line")), "repeated in this file"))
        .unionByName(unchanged(alone.filter(F.col("action") == "unchanged"), "no change"))
    )
    section = Window.partitionBy("path", "section")
    return listed.select(
        "path", "line", "section", F.row_number().over(section.orderBy("line")).cast("bigint").alias("position"), "reason", "raw",
        F.count(F.lit(1)).over(section).alias("n_all"),
    )


def import_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Later records repeating a (listing, code) key earlier in the same file."""
    firsts = cleaning.first_of_key(_accepted(spark, folder))
    return firsts.filter(F.col("line") > F.col("first_line")).select(
        "path", "line", "first_line", "listing_name", "confirmation_code", F.lit("repeated in this file").alias("reason")
    )


def _candidates(staged: DataFrame) -> DataFrame:
    firsts = cleaning.first_of_key(staged.filter(F.col("reject").isNull()))
    return firsts.filter(F.col("line") == F.col("first_line")).drop("first_line")


def _matched_alone(spark: SparkSession, folder: str) -> DataFrame:
    ledger = load_ledger(spark, folder)
    return reconcile.match_alone(_candidates(_intake(spark, folder).staged), reconcile.stored_bookings(ledger))


def import_preserve_detail(spark: SparkSession, folder: str) -> DataFrame:
    """For records matching a stored booking: the guest and contact that would be written."""
    m = _matched_alone(spark, folder).filter(F.col("reservation_id").isNotNull())
    return m.select(
        "path", "line", F.col("p_guest_name").alias("guest_name"), F.col("p_contact").alias("contact"), "guest_kept", "contact_kept"
    )


def import_field_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every export-owned field an import would change, with old and new text."""
    m = _matched_alone(spark, folder).filter(F.col("reservation_id").isNotNull())
    return m.select("path", "line", F.inline("changes"))


def import_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per good file, alone against the stored ledger: total, new, changed, unchanged, unreadable."""
    it = _intake(spark, folder)
    m = reconcile.match_alone(_candidates(it.staged), reconcile.stored_bookings(load_ledger(spark, folder)))
    per = m.groupBy("path").agg(
        F.count(F.when(F.col("action") == "new", 1)).alias("new"),
        F.count(F.when(F.col("action") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("action") == "unchanged", 1)).alias("_same"),
    )
    totals = it.staged.groupBy("path").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("reject").isNotNull(), 1)).alias("unreadable")
    )
    ok = it.checks.filter(F.col("status") == "ok").select("path")
    j = ok.join(totals, "path", "left").join(per, "path", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "path", z("total").alias("total"), z("new").alias("new"), z("changed").alias("changed"),
        (z("total") - z("new") - z("changed") - z("unreadable")).alias("unchanged"), z("unreadable").alias("unreadable"),
    )


def import_new_preview(spark: SparkSession, folder: str) -> DataFrame:
    """New bookings an import would add, each with the total of the charges it would get."""
    ledger = load_ledger(spark, folder)
    m = reconcile.match_alone(_candidates(_intake(spark, folder).staged), reconcile.stored_bookings(ledger))
    new = m.filter(F.col("action") == "new")
    seeds = reconcile.seed_charges(new.select("path", "line", "status", "nights"), ledger.meta)
    totals = seeds.groupBy("path", "line").agg(F.sum("amount").alias("_seeded"))
    return new.join(totals, ["path", "line"], "left").select(
        "path", "line", "listing_name", "confirmation_code", "status", "start_date", "nights", "earnings", "currency",
        F.coalesce(F.col("_seeded"), F.lit(0)).cast("decimal(18,3)").alias("seeded_total"),
    )


def import_nights_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Changed bookings whose nights would move (their per-night charges are not repriced)."""
    m = _matched_alone(spark, folder).filter(F.exists("changes", lambda e: e["field"] == "nights"))
    return m.select(
        "path", "line", "reservation_id", "listing_name", "confirmation_code",
        F.col("s_nights").alias("old_nights"), F.col("nights").alias("new_nights"),
    )


def import_cancel_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per good file: bookings an import would cancel and the charges about to be purged."""
    ledger = load_ledger(spark, folder)
    it = _intake(spark, folder)
    m = reconcile.match_alone(_candidates(it.staged), reconcile.stored_bookings(ledger))
    hit = m.filter(
        (F.col("action") == "changed") & ~is_cancelled(F.col("s_status")) & is_cancelled(F.col("status"))
    ).select("path", "reservation_id").distinct()
    ch = ledger.booking_charges.groupBy("reservation_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total"), F.sum(F.when(F.col("is_paid"), F.col("amount"))).alias("_paid")
    )
    per = hit.join(ch, "reservation_id", "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("_n").alias("charges"), F.sum("_total").alias("charge_total"),
        F.sum("_paid").alias("paid_total"),
    )
    ok = it.checks.filter(F.col("status") == "ok").select("path")
    return ok.join(per, "path", "left").select(
        "path",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
        F.coalesce("charge_total", F.lit(0)).cast("decimal(38,3)").alias("charge_total"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(38,3)").alias("paid_total"),
    )


def listing_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The listings table after adding names first seen in the exports, in order of appearance."""
    ledger = load_ledger(spark, folder)
    acc = _accepted(spark, folder)
    seen = acc.groupBy(F.col("listing_name").alias("name")).agg(F.min(F.struct("path", "line")).alias("first_seen"))
    unseen = seen.join(ledger.listings.select("name"), "name", "left_anti")
    new = reconcile.ordered_listing_ids(unseen, ledger.listings)
    return ledger.listings.select("id", "name", F.lit(False).alias("is_new")).unionByName(new.select("id", "name", F.lit(True).alias("is_new")))


def seed_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges each new, uncancelled imported booking would be given."""
    ledger = load_ledger(spark, folder)
    m = reconcile.match_alone(_candidates(_intake(spark, folder).staged), reconcile.stored_bookings(ledger))
    new = m.filter(F.col("action") == "new")
    first = new.groupBy(*reconcile.KEY).agg(F.min_by(F.struct("status", "nights"), F.struct("path", "line")).alias("_b"))
    seeds = reconcile.seed_charges(first.select(*reconcile.KEY, "_b.status", "_b.nights"), ledger.meta)
    return seeds.select(*reconcile.KEY, "kind", "amount", F.lit(False).alias("is_paid"), F.lit(None).cast("date").alias("date_paid"))


def file_order(checks: DataFrame, files: DataFrame, order: Sequence[Column | str] = ("path",)) -> DataFrame:
    """(path, file_order from 1) of the files that pass the check, by default in path order (byte order)."""
    ok = files.join(checks.filter(F.col("status") == "ok").select("path"), "path", "left_semi")
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = ok.select("path", *[c.alias(f"_key{i}") for i, c in enumerate(keys)])
    found = with_position(ranked, [F.col(f"_key{i}") for i in range(len(keys))], "file_order")
    return found.select("path", F.col("file_order").cast("int").alias("file_order"))


def commit_folder(spark: SparkSession, ledger: Ledger, files: DataFrame, by_arrival: bool = False,
                  at: dt.datetime | None = None) -> reconcile.Commit:
    """Plan and commit every good file of ``files`` in order against ``ledger``."""
    return commit_intake(ledger, intake(spark, files, ledger.meta, at), by_arrival)


def commit_intake(ledger: Ledger, it: Intake, by_arrival: bool = False, ids_above: int = 0) -> reconcile.Commit:
    """Plan and commit the good files of an intake in path or arrival order against ``ledger``; new
    bookings get ids above ``ids_above``."""
    order = file_order(it.checks, it.files, ("received_at", "path") if by_arrival else ("path",))
    return reconcile.commit_in_order(ledger, it.staged, order, it.at, ids_above)


def import_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: every data record's action when the files are committed in path order.

    Writes the plan for review, and what the import can't use, to a new folder; the ledger stays as it is.
    """
    it, out = _intake(spark, folder), new_folder(spark, "import_classify")
    quarantine(it, out)
    actions = commit_intake(load_ledger(spark, folder), it).actions
    return publish(actions.select("path", "line", "action", "listing_name", "confirmation_code"), out, "plan")


def import_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit every good file in path order into a new ledger folder; four counts per file."""
    it, out = _intake(spark, folder), new_folder(spark, "import_commit")
    quarantine(it, out)
    c = commit_intake(load_ledger(spark, folder), it)
    write_ledger(c.ledger, f"{out}/ledger")
    c.actions.write.parquet(f"{out}/plan.parquet")
    return c.counts.select("path", "inserted", "seeded", "updated", "purged")


def import_in_parts(spark: SparkSession, folder: str, part_bookings: int = PART_BOOKINGS) -> DataFrame:
    """Commit every good file in path order to a ledger stored in parts of ``part_bookings`` bookings;
    every part of the new ledger, its rows, and whether the import had to write it.

    The ledger of ``folder`` is dealt into parts first. A ledger that is stored so already needs only
    ``write_changed_parts``, whose cost follows the parts that the files touch.
    """
    it, out = _intake(spark, folder), new_folder(spark, "import_in_parts")
    quarantine(it, out)
    changes = commit_intake(write_parted_ledger(load_ledger(spark, folder), f"{out}/before", part_bookings), it).changes
    changes = reconcile.Changes(**{name: materialize(df) for name, df in changes.tables().items()})
    write_changed_parts(spark, f"{out}/before", changes, f"{out}/ledger")
    return part_index(spark, f"{out}/ledger").select("table_name", "part", "n_rows", F.startswith("path", F.lit(f"{out}/ledger/")).alias("written"))


def import_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that each export file changes on a booking then on file, with the value just
    before that file and after it, when the files are committed in path order."""
    return commit_intake(load_ledger(spark, folder), _intake(spark, folder)).edits


def export_date() -> Column:
    """The day an export file was made: the last date written yyyy-MM-dd in its path, else the UTC
    day it arrived."""
    dates = F.filter(F.transform(F.regexp_extract_all("path", F.lit(r"\d{4}-\d{2}-\d{2}"), F.lit(0)), lambda d: d.try_cast("date")), lambda d: d.isNotNull())
    return F.coalesce(F.try_element_at(dates, F.lit(-1)), F.to_date(F.to_utc_timestamp("received_at", F.current_timezone())))


def import_setbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Every booking field that holds older data because an export arrived late.

    Compares the bookings as the files leave them in order of arrival with what they would be had
    the files come in order of their export dates. Writes nothing to the ledger.
    """
    it, ledger = _intake(spark, folder), load_ledger(spark, folder)
    arrival = [F.col("received_at"), F.col("path")]
    current, expected = (
        reconcile.commit_in_order(ledger, it.staged, file_order(it.checks, it.files, order), it.at).outcome
        for order in (arrival, [export_date(), *arrival])
    )
    both = current.join(expected.withColumnRenamed("state", "expected"), reconcile.KEY)
    old, new = ({f: F.col(f"{side}.{f}") for f in EXPORT_OWNED_FIELDS} for side in ("state", "expected"))
    changes = both.select(*reconcile.KEY, F.inline(reconcile.changes_array(old, new)))
    return changes.select(*reconcile.KEY, "field", F.col("old_value").alias("current_value"), F.col("new_value").alias("expected_value"))


def import_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's export files into the ledger in arrival order; every booking of the
    resulting ledger with its charges' count and total."""
    from stayledger.streaming.import_stream import booking_outcome, run_import_stream

    state = new_folder(spark, "import_stream")
    # The file source reads folders or patterns; a one-file table is addressed by a pattern.
    source = f"{folder}/export_files.parque[t]"
    return booking_outcome(run_import_stream(spark, source, folder, state))
