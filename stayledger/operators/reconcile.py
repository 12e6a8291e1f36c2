"""Reconciling staged export records with the ledger: matching, detail preservation, field
diffs, classification, and committing a whole batch of files in order.

Matching is one join of staged records to stored bookings on (listing name, confirmation
code). Committing many files in order is a per-booking fold: a booking's fate depends only on
the records that name it, so files are never applied one Spark job at a time. Per key, window
functions over the file order give each record the state left by the files before it, and
grouped aggregates give the final state, the seeded charges and the purge points.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stayledger.functions.money import round_half_up
from stayledger.functions.text import WS, is_blank, trim_ws
from stayledger.model import CHARGE_KINDS, EXPORT_FIELD_LABELS, EXPORT_OWNED_FIELDS, MONEY, SCHEMAS, Ledger
from stayledger.operators.changes import CHARGE_COLUMNS, with_fresh_ids
from stayledger.operators.cleaning import first_of_key
from stayledger.operators.ordering import with_position
from stayledger.operators.settings import is_cancelled, settings
from stayledger.session import materialize

KEY = ["listing_name", "confirmation_code"]
COUNT_FIELDS = ("adults", "children", "infants", "nights")
DATE_FIELDS = ("start_date", "end_date", "booked_date")
NAME_MARKS = ("_first", "_spelling_change", "_words", "_s_words", "_is_stored")
RESERVATION_COLUMNS = [f.name for f in SCHEMAS["reservations"].fields]


def stored_bookings(ledger: Ledger) -> DataFrame:
    """Stored bookings keyed by listing name and code, their export-owned fields as ``s_<field>``."""
    names = ledger.listings.select(F.col("id").alias("listing_id"), F.col("name").alias("listing_name"))
    r = ledger.reservations.join(names, "listing_id", "inner")
    return r.select(
        "listing_name", "confirmation_code", F.col("id").alias("reservation_id"), F.col("listing_id").alias("s_listing_id"),
        *[F.col(f).alias(f"s_{f}") for f in EXPORT_OWNED_FIELDS],
    )


def name_words(c: Column) -> Column:
    """Lower-cased words of a name, split on white space."""
    return F.filter(F.split(F.lower(F.coalesce(trim_ws(c), F.lit(""))), f"{WS}+"), lambda w: w != "")


def is_shortened(new: Column, old: Column) -> Column:
    """``new`` is a shortened form of ``old``: at least one word, fewer words, and every word
    found among the old name's words (case and order ignored)."""
    a, b = name_words(new), name_words(old)
    return (F.size(a) > 0) & (F.size(a) < F.size(b)) & F.forall(a, lambda w: F.array_contains(b, w))


def preserve_guest(new: Column, old: Column) -> Column:
    """True when the stored guest name is kept: the new one is blank, or only a shortened form."""
    return (is_blank(new) & ~is_blank(old)) | is_shortened(new, old)


def preserve_contact(new: Column, old: Column) -> Column:
    return is_blank(new) & ~is_blank(old)


def _text(c: Column) -> Column:
    return F.coalesce(trim_ws(c), F.lit(""))


def field_differs(field: str, old: Column, new: Column) -> Column:
    """Whether an export-owned field changed, compared by its type: earnings within 0.0005,
    counts with NULL as 0, dates as yyyy-MM-dd text, the rest as trimmed text with NULL as empty."""
    if field == "earnings":
        return F.abs(F.coalesce(old, F.lit(0)).cast("decimal(38,6)") - F.coalesce(new, F.lit(0)).cast("decimal(38,6)")) >= F.lit(0.0005)
    if field in COUNT_FIELDS:
        return F.coalesce(old, F.lit(0)) != F.coalesce(new, F.lit(0))
    if field in DATE_FIELDS:
        return ~old.eqNullSafe(new)
    return _text(old) != _text(new)


def shown(field: str, c: Column) -> Column:
    """A field's value as diff text; '—' when NULL or empty."""
    if field == "earnings":
        t = c.cast(MONEY).cast("string")
    elif field in DATE_FIELDS:
        t = F.date_format(c, "yyyy-MM-dd")
    else:
        t = c.cast("string")
    return F.when(t.isNull() | (t == ""), F.lit("—")).otherwise(t)


def changes_array(old: dict[str, Column], new: dict[str, Column]) -> Column:
    """The list of (field, label, old_value, new_value) for the export-owned fields that differ."""
    entries = [
        F.struct(
            F.lit(f).alias("field"), F.lit(EXPORT_FIELD_LABELS[f]).alias("label"),
            shown(f, old[f]).alias("old_value"), shown(f, new[f]).alias("new_value"),
            field_differs(f, old[f], new[f]).alias("differs"),
        )
        for f in EXPORT_OWNED_FIELDS
    ]
    return F.transform(F.filter(F.array(*entries), lambda e: e["differs"]), lambda e: e.dropFields("differs"))


def match_alone(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates (first valid record per file and key) against the stored ledger as given,
    each file alone: preserved guest and contact, the change list and the action
    ('new', 'changed' or 'unchanged')."""
    j = candidates.join(stored, KEY, "left")
    guest_kept = F.col("reservation_id").isNotNull() & preserve_guest(F.col("guest_name"), F.col("s_guest_name"))
    contact_kept = F.col("reservation_id").isNotNull() & preserve_contact(F.col("contact"), F.col("s_contact"))
    j = j.select(
        "*",
        F.when(guest_kept, F.col("s_guest_name")).otherwise(F.col("guest_name")).alias("p_guest_name"),
        F.when(contact_kept, F.col("s_contact")).otherwise(F.col("contact")).alias("p_contact"),
        guest_kept.alias("guest_kept"),
        contact_kept.alias("contact_kept"),
    )
    new = {f: F.col(f"p_{f}") if f in ("guest_name", "contact") else F.col(f) for f in EXPORT_OWNED_FIELDS}
    old = {f: F.col(f"s_{f}") for f in EXPORT_OWNED_FIELDS}
    j = j.withColumn("changes", F.when(F.col("reservation_id").isNotNull(), changes_array(old, new)))
    action = (
        F.when(F.col("reservation_id").isNull(), F.lit("new"))
        .when(F.size("changes") > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.withColumn("action", action)


def seed_amounts(nights: Column, st: str = "_st") -> list[tuple[str, Column]]:
    """(kind, amount) of the non-optional charges a new booking receives, at current defaults."""
    out = []
    for kind in CHARGE_KINDS:
        if kind.optional:
            continue
        rate = F.col(f"{st}.rate_{kind.key}")
        raw = F.when(nights > 0, rate * nights).otherwise(F.lit(0)) if kind.per_night else rate
        out.append((kind.key, round_half_up(raw.cast("decimal(38,6)"), 3).cast(MONEY)))
    return out


def seed_charges(bookings: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per booking (with ``status`` and ``nights``) and seeded kind with an amount above 0;
    cancelled bookings get none."""
    st = F.broadcast(settings(meta)).alias("_st")
    live = bookings.filter(~is_cancelled(F.col("status"))).crossJoin(st)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), a.alias("amount")) for k, a in seed_amounts(F.col("nights"))])
    exploded = live.select("*", F.inline(kinds))
    return exploded.filter(F.col("amount") > 0).drop(*[c for c in st.columns])


# ---------------------------------------------------------------- batch commit


@dataclass(frozen=True)
class Changes:
    """What each file of a batch writes to the ledger, marked with its ``file_order``: new listings,
    the bookings it inserts or overwrites, the charges it seeds and the ids (and bookings) of those it purges."""

    listings: DataFrame
    bookings: DataFrame
    seeded: DataFrame
    purged: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(vars(self))


def with_changes(ledger: Ledger, changes: Changes, carried: Sequence[str] = ()) -> Ledger:
    """``ledger`` after all files of ``changes``. A booking takes its export-owned fields from the
    last file that wrote it and keeps its user-owned ones, and those named by ``carried``."""
    last = F.max_by(F.struct(*[c for c in changes.bookings.columns if c not in ("id", "file_order")]), "file_order")
    latest = changes.bookings.groupBy("id").agg(last.alias("_new"))
    written = F.col("_new").isNotNull()

    def merged(c: str) -> Column:
        if c in EXPORT_OWNED_FIELDS or c == "imported_at":
            return F.when(written, F.col(f"_new.{c}")).otherwise(F.col(c))
        if c in ("confirmation_code", "listing_id"):
            return F.coalesce(c, f"_new.{c}")
        return F.coalesce(c, F.lit(False)) if c == "payout_received" else F.col(c)

    charges = ledger.booking_charges.select(*CHARGE_COLUMNS).unionByName(changes.seeded.select(*CHARGE_COLUMNS))
    return ledger.replace(
        listings=ledger.listings.select("id", "name").unionByName(changes.listings.select("id", "name")),
        reservations=ledger.reservations.join(latest, "id", "full").select(*[merged(c).alias(c) for c in (*RESERVATION_COLUMNS, *carried)]),
        booking_charges=charges.join(changes.purged.select("id"), "id", "left_anti").select(*CHARGE_COLUMNS),
    )


class Commit:
    """A committed batch: each record's action, the fields that changed on bookings then on file,
    the export-owned fields that each named booking ends with (``outcome``), and (built on first
    use) what each file writes, the per-file counts and the new ledger. A dry run reads only the
    actions and never pays for new ids or charges."""

    def __init__(self, before: Ledger, actions: DataFrame, edits: DataFrame, outcome: DataFrame,
                 apply: Callable[[], tuple[Changes, DataFrame]]):
        self.before, self.actions, self.edits, self.outcome = before, actions, edits, outcome
        self._apply = apply

    @cached_property
    def _applied(self) -> tuple[Changes, DataFrame]:
        return self._apply()

    @property
    def changes(self) -> Changes:
        return self._applied[0]

    @property
    def counts(self) -> DataFrame:
        return self._applied[1]

    @cached_property
    def ledger(self) -> Ledger:
        return with_changes(self.before, self.changes)


def _versions(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Each candidate beside the state its key had before its file: the stored booking for the
    first file naming the key, else the previous file's record."""
    w = Window.partitionBy(*KEY).orderBy("file_order")
    j = candidates.join(stored, KEY, "left")
    j = j.withColumn("_ordinal", F.row_number().over(w))
    prev = {f: F.when(F.col("_ordinal") == 1, F.col(f"s_{f}")).otherwise(F.lag(f).over(w)) for f in EXPORT_OWNED_FIELDS if f not in ("guest_name", "contact")}
    earlier_contact = F.last("contact", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    j = j.select(
        "*",
        *[c.alias(f"v_{f}") for f, c in prev.items()],
        F.when(is_blank(earlier_contact), F.col("s_contact")).otherwise(earlier_contact).alias("v_contact"),
    )
    return j


def _follow_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the name in force before each row of bookings sorted by key and file, read as a stream."""
    name, words, started = None, [], False
    for batch in batches:
        first = batch.column("_first").to_numpy(zero_copy_only=False)
        turns = np.flatnonzero(first | batch.column("_spelling_change").to_numpy(zero_copy_only=False))
        names, current = [name], 0
        before = np.zeros(batch.num_rows, np.int64)
        events = batch.select(["guest_name", "s_guest_name", "_words", "_s_words", "_is_stored", "_spelling_change"]).take(pa.array(turns))
        done = 0
        for i, is_first, row in zip(turns.tolist(), first[turns].tolist(), events.to_pylist()):
            before[done:i] = current
            if is_first:
                name, words, started = row["s_guest_name"], row["_s_words"], row["_is_stored"]
                names.append(name)
                current = len(names) - 1
            before[i], done = current, i + 1
            if row["_spelling_change"]:
                new = row["_words"]
                if not (started and len(new) < len(words) and set(new) <= set(words)):
                    name, words = row["guest_name"], new
                    names.append(name)
                    current = len(names) - 1
                started = True
        before[done:] = current
        in_force = pa.array(names, pa.string()).take(pa.array(before))
        kept = [c for c in batch.schema.names if c not in NAME_MARKS]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), in_force], names=[*kept, "v_guest_name"])


def with_guest_in_force(versions: DataFrame) -> DataFrame:
    """``versions`` with ``v_guest_name``: the guest name in force before each file.

    A name only gives way to a name that is neither blank nor a shortened form of it, so this one
    rule is carried along a booking's files in order. The windows of ``versions`` leave each booking's
    rows together and in order of their files; they are read on as a stream that remembers one name,
    however many files a booking is in. Names spelled exactly as the previous one never change it.
    """
    before = Window.partitionBy(*KEY).orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    prev_name = F.last("guest_name", ignorenulls=True).over(before)
    marked = versions.select(
        "*", (F.count(F.lit(1)).over(before) == 0).alias("_first"),
        (F.col("guest_name").isNotNull() & ~F.col("guest_name").eqNullSafe(prev_name)).alias("_spelling_change"),
    )
    marked = marked.select(
        "*", F.when(F.col("_spelling_change"), name_words(F.col("guest_name"))).alias("_words"),
        F.when(F.col("_first"), name_words(F.col("s_guest_name"))).alias("_s_words"), F.col("reservation_id").isNotNull().alias("_is_stored"),
    )
    schema = T.StructType([f for f in marked.schema if f.name not in NAME_MARKS]).add("v_guest_name", T.StringType())
    return marked.sortWithinPartitions(*KEY, "file_order").mapInArrow(_follow_names, schema)


def classify_in_order(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Each candidate's action when files are committed one after another in ``file_order``:
    'new' for the first record of a key the ledger lacks, else 'changed' when a field differs
    from the state the earlier files left, else 'unchanged'. Adds the preserved guest and
    contact (``p_*``) and the change list."""
    v = with_guest_in_force(_versions(candidates, stored))
    exists = F.col("reservation_id").isNotNull() | (F.col("_ordinal") > 1)
    guest_kept = exists & preserve_guest(F.col("guest_name"), F.col("v_guest_name"))
    contact_kept = exists & preserve_contact(F.col("contact"), F.col("v_contact"))
    v = v.select(
        "*",
        F.when(guest_kept, F.col("v_guest_name")).otherwise(F.col("guest_name")).alias("p_guest_name"),
        F.when(contact_kept, F.col("v_contact")).otherwise(F.col("contact")).alias("p_contact"),
    )
    new = {f: F.col(f"p_{f}") if f in ("guest_name", "contact") else F.col(f) for f in EXPORT_OWNED_FIELDS}
    old = {f: F.col(f"v_{f}") for f in EXPORT_OWNED_FIELDS}
    v = v.withColumn("changes", F.when(exists, changes_array(old, new)))
    action = F.when(~exists, F.lit("new")).when(F.size("changes") > 0, F.lit("changed")).otherwise(F.lit("unchanged"))
    return v.withColumn("action", action)


def _written() -> Column:
    """The export-owned fields that a classified record writes; NULL for an unchanged one."""
    fields = [(F.col(f"p_{f}") if f in ("guest_name", "contact") else F.col(f)).alias(f) for f in EXPORT_OWNED_FIELDS]
    return F.when(F.col("action") != "unchanged", F.struct(*fields))


def _outcome(classified: DataFrame) -> DataFrame:
    """Each named booking's fields (``state``) after the last file: as last written, else as stored."""
    as_stored = F.any_value(F.struct(*[F.col(f"s_{f}").alias(f) for f in EXPORT_OWNED_FIELDS]))
    last = F.max_by(_written(), F.when(F.col("action") != "unchanged", F.col("file_order")))
    return classified.groupBy(*KEY).agg(F.coalesce(last, as_stored).alias("state"))


def _edits(classified: DataFrame) -> DataFrame:
    """Every field that a record changed, with its value before: that of the last record that was
    written, else the stored one. Unchanged records write nothing, even where they spell a value
    in another way."""
    new = {f: F.col(f"p_{f}") if f in ("guest_name", "contact") else F.col(f) for f in EXPORT_OWNED_FIELDS}
    earlier = Window.partitionBy(*KEY).orderBy("file_order").rowsBetween(Window.unboundedPreceding, -1)
    rows = classified.withColumn("_before", F.last(_written(), ignorenulls=True).over(earlier)).filter(F.col("action") == "changed")
    old = {f: F.when(F.col("_before").isNotNull(), F.col(f"_before.{f}")).otherwise(F.col(f"s_{f}")) for f in EXPORT_OWNED_FIELDS}
    return rows.select("path", "line", *KEY, F.inline(changes_array(old, new)))


def ordered_listing_ids(new_names: DataFrame, listings: DataFrame) -> DataFrame:
    """Fresh listing ids for unseen names, above every stored id and increasing with first
    appearance (``first_seen``). The names are range-sorted, each partition numbers its own
    rows, and a one-row-per-partition offset table (broadcast) makes the numbers global."""
    top = listings.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_top"))
    ranked = with_position(new_names.select("name", "first_seen"), [F.col("first_seen").asc(), F.col("name").asc()], "_rank")
    return ranked.crossJoin(top).select((F.col("_top") + F.col("_rank")).alias("id"), "name", "first_seen")


def commit_in_order(ledger: Ledger, staged: DataFrame, committed_files: DataFrame, at: dt.datetime, ids_above: int = 0) -> Commit:
    """Commit every staged record of ``committed_files`` (path, file_order from 1) in order.

    New bookings are inserted (adding unseen listings, seeding charges unless cancelled),
    changed ones get the 12 export-owned fields and a new ``imported_at``; user-owned columns
    are never written. After each file every charge of a cancelled booking is purged, so a
    charge goes at the first file after which its booking is cancelled. New bookings get ids above
    ``ids_above``.
    """
    st = staged.join(committed_files, "path", "inner")
    accepted = st.filter(F.col("reject").isNull())
    firsts = first_of_key(accepted)
    candidates = firsts.filter(F.col("line") == F.col("first_line")).select("path", "line", "file_order", *KEY, *EXPORT_OWNED_FIELDS)
    repeated = firsts.filter(F.col("line") > F.col("first_line")).select("path", "line", *KEY, F.lit("repeated").alias("action"))
    rejected = st.filter(F.col("reject").isNotNull()).select(
        "path", "line", F.col("listing_name"), F.col("confirmation_code"), F.lit("rejected").alias("action")
    )
    stored = stored_bookings(ledger)
    classified = classify_in_order(candidates, stored)
    classified = materialize(classified.drop("changes", *[f"v_{f}" for f in EXPORT_OWNED_FIELDS]))
    actions = classified.select("path", "line", *KEY, "action").unionByName(repeated).unionByName(rejected)
    return Commit(ledger, actions, _edits(classified), _outcome(classified), lambda: _changes_in_order(ledger, classified, stored, committed_files, at, ids_above))


def _changes_in_order(ledger: Ledger, classified: DataFrame, stored: DataFrame, committed_files: DataFrame,
                      at: dt.datetime, ids_above: int) -> tuple[Changes, DataFrame]:
    """What each file of a classified batch writes, and its four counts."""
    inserted = classified.filter(F.col("action") == "new")

    # Listings: unseen names of inserted bookings get ordered fresh ids.
    first_seen = inserted.groupBy(F.col("listing_name").alias("name")).agg(F.min(F.struct("file_order", "line")).alias("first_seen"))
    unseen = first_seen.join(ledger.listings.select("name"), "name", "left_anti")
    listings = ordered_listing_ids(unseen, ledger.listings).select(F.col("first_seen.file_order").alias("file_order"), "id", "name")

    # Bookings: every record that isn't unchanged is written, under its stored id or a fresh one.
    names = ledger.listings.select("id", "name").unionByName(listings.select("id", "name"))
    fresh = with_fresh_ids(
        inserted.select(*KEY, "file_order").join(names.select(F.col("id").alias("new_listing_id"), F.col("name").alias("listing_name")), "listing_name"),
        ledger.reservations, order=[F.col("file_order"), F.col("listing_name"), F.col("confirmation_code")], above=ids_above,
    ).drop("file_order").withColumnRenamed("id", "new_id")
    written = classified.filter(F.col("action") != "unchanged")
    on_file = written.filter(F.col("reservation_id").isNotNull()).withColumns(
        {c: F.lit(None).cast("bigint") for c in ("new_listing_id", "new_id")})
    added = written.filter(F.col("reservation_id").isNull()).join(fresh, KEY, "left")
    bookings = on_file.unionByName(added).select(
        "file_order", F.coalesce("reservation_id", "new_id").alias("id"), F.coalesce("s_listing_id", "new_listing_id").alias("listing_id"),
        "confirmation_code", *[(F.col(f"p_{f}") if f in ("guest_name", "contact") else F.col(f)).alias(f) for f in EXPORT_OWNED_FIELDS],
        F.lit(at).cast("timestamp").alias("imported_at"),
    )

    # Charges: seeds of inserted bookings (by their inserting record), purges per booking.
    cancel_at = classified.groupBy(*KEY).agg(
        F.min(F.when(is_cancelled(F.col("status")), F.col("file_order"))).alias("_first_cancel"),
        F.min(F.when(is_cancelled(F.col("status")) & (F.col("action") != "new"), F.col("file_order"))).alias("_cancel_after_insert"),
    )
    seeds = seed_charges(inserted.select(*KEY, "file_order", "status", "nights"), ledger.meta)
    seeds = seeds.join(cancel_at.select(*KEY, F.col("_cancel_after_insert").alias("purge_order")), KEY, "left").join(fresh, KEY)
    seeds = with_fresh_ids(
        seeds.select(
            "file_order", "purge_order", F.col("new_id").alias("reservation_id"), "kind", "amount", F.lit(None).cast("date").alias("date_paid"),
            F.lit(False).alias("is_paid"), F.lit(None).cast("string").alias("note"),
        ),
        ledger.booking_charges, order=[F.col("reservation_id"), F.col("kind")],
    )

    # Of the stored bookings that no file names, only those cancelled before take part.
    named = classified.filter(F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
        F.max(is_cancelled(F.col("s_status"))).alias("_was_cancelled"),
        F.min(F.when(is_cancelled(F.col("status")), F.col("file_order"))).alias("_first_cancel"),
        F.max(F.when(F.col("file_order") == 1, ~is_cancelled(F.col("status")))).alias("_live_at_first_file"),
    )
    unnamed = stored.filter(is_cancelled(F.col("s_status"))).select("reservation_id").join(named, "reservation_id", "left_anti")
    any_file = committed_files.agg(F.min("file_order").alias("_f1"))
    purge_order = F.when(
        F.col("_was_cancelled") & F.col("_f1").isNotNull() & ~F.coalesce(F.col("_live_at_first_file"), F.lit(False)),
        F.col("_f1"),
    ).otherwise(F.col("_first_cancel"))
    stored_purge = (
        named.crossJoin(any_file).select("reservation_id", purge_order.alias("purge_order"))
        .unionByName(unnamed.crossJoin(any_file).select("reservation_id", F.col("_f1").alias("purge_order"))).filter(F.col("purge_order").isNotNull())
    )
    purged = (
        ledger.booking_charges.join(stored_purge, "reservation_id").select("purge_order", "id", "reservation_id")
        .unionByName(seeds.select("purge_order", "id", "reservation_id")).filter(F.col("purge_order").isNotNull()).withColumnRenamed("purge_order", "file_order")
    )

    def per_file(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("file_order").agg(F.count(F.lit(1)).alias(name))

    counts = committed_files.select("path", "file_order")
    for rows, name in ((inserted, "inserted"), (seeds, "seeded"), (classified.filter(F.col("action") == "changed"), "updated"), (purged, "purged")):
        counts = counts.join(per_file(rows, name), "file_order", "left")
    counts = counts.select("path", "file_order", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "seeded", "updated", "purged")])
    return Changes(listings, bookings, seeds.select("file_order", *CHARGE_COLUMNS), purged), counts
