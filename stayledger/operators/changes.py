"""Bulk ledger changes driven by change tables.

Each job takes the current tables and a batch of changes and returns the new table(s) plus the
changes it refused, with a reason. Batches are applied with set-based joins: a change table is
first checked for keys it names twice (all such rows are refused, since their order is not
defined), then joined to the stored rows on the key, so the work is one shuffle per key no matter
how many changes arrive.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import parse_amount, round_half_up
from stayledger.functions.text import blank_to_null, is_blank, trim_ws
from stayledger.model import CHARGE_KINDS, DEFAULT_SETTINGS, KIND_KEYS, MONEY, SCHEMA_VERSION, SCHEMAS, Ledger
from stayledger.operators.ordering import with_position
from stayledger.operators.settings import is_cancelled, settings
from stayledger.session import materialize

CHARGE_COLUMNS = [f.name for f in SCHEMAS["booking_charges"].fields]
EXPENSE_COLUMNS = [f.name for f in SCHEMAS["expenses"].fields]
NOTE_COLUMNS = [f.name for f in SCHEMAS["notes"].fields]


@dataclass(frozen=True)
class Applied:
    """A change job's outcome: the new table and the refused change rows with their reason."""

    table: DataFrame
    rejected: DataFrame


def with_fresh_ids(new_rows: DataFrame, existing: DataFrame, id_col: str = "id", order: list | None = None, above: int = 0) -> DataFrame:
    """Give rows unique ids above every existing id and above ``above``.

    The offset is one global max (a one-row aggregate). Without ``order`` each row adds a
    partition-local monotonically increasing number: unique, but only stable if the rows are
    consumed once. With ``order`` (a total order) the ids follow it, are dense, and are
    materialised once, so every later use of the rows sees the same ids.
    """
    top = existing.agg(F.greatest(F.max(id_col), F.lit(above)).cast("bigint").alias("_top"))
    if order:
        ranked = with_position(new_rows, order, "_rank")
        return ranked.crossJoin(top).withColumn(id_col, (F.col("_top") + F.col("_rank")).cast("bigint")).drop("_top", "_rank")
    return new_rows.crossJoin(top).withColumn(
        id_col, (F.col("_top") + F.lit(1) + F.monotonically_increasing_id()).cast("bigint")
    ).drop("_top")


def split_repeated_keys(changes: DataFrame, keys: list[str], reason: str = "key repeated in the batch") -> tuple[DataFrame, DataFrame]:
    """(rows whose key occurs once, rows whose key occurs more than once with ``reason``).

    The key counts are a partial aggregate, joined back on the key; adaptive execution splits
    a hot key's rows across tasks on the larger side of that join.
    """
    counts = changes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    tagged = changes.join(counts, keys, "left")
    once = tagged.filter(F.col("_n") == 1).drop("_n")
    repeated = tagged.filter(F.col("_n") > 1).drop("_n").withColumn("reason", F.lit(reason))
    return once, repeated


def cancelled_ids(reservations: DataFrame) -> DataFrame:
    return reservations.filter(is_cancelled(F.col("status"))).select(F.col("id").alias("reservation_id"))


# ---------------------------------------------------------------- charge patches


def _merged_patch(patches: DataFrame, charges: DataFrame) -> DataFrame:
    """Each patch beside the stored charge of its key, with the merged values.

    NULL amount or is_paid keeps the stored value; date_paid and note apply only when their
    ``set_`` flag is true, and then NULL clears them.
    """
    s = charges.select(
        "reservation_id", "kind", F.col("id").alias("s_id"), F.col("amount").alias("s_amount"),
        F.col("date_paid").alias("s_date_paid"), F.col("is_paid").alias("s_is_paid"), F.col("note").alias("s_note"),
    )
    j = patches.join(s, ["reservation_id", "kind"], "left")
    return j.select(
        "*",
        F.coalesce(F.col("amount"), F.col("s_amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("m_amount"),
        F.coalesce(F.col("is_paid"), F.col("s_is_paid"), F.lit(False)).alias("m_is_paid"),
        F.when(F.coalesce(F.col("set_date_paid"), F.lit(False)), F.col("date_paid")).otherwise(F.col("s_date_paid")).alias("m_date_paid"),
        F.when(F.coalesce(F.col("set_note"), F.lit(False)), F.col("note")).otherwise(F.col("s_note")).alias("m_note"),
    )


def _patch_warning() -> Column:
    """Why a merged patch can't be marked as paid, or NULL."""
    return (
        F.when(F.col("m_is_paid") & (F.col("m_amount") <= 0), F.lit("no amount"))
        .when(F.col("m_is_paid") & F.col("m_date_paid").isNull(), F.lit("no paid date"))
    )


def validate_charge_patches(patches: DataFrame, charges: DataFrame) -> DataFrame:
    """Judge every patch (repeats included) on its merged values.

    Paid needs an amount above 0 and a paid date; otherwise the flag is cleared and a warning
    given, while everything else is still saved. Notes are trimmed, blank to NULL.
    """
    m = _merged_patch(patches, charges)
    warning = _patch_warning()
    return m.select(
        "reservation_id", "kind",
        F.col("m_amount").alias("amount"),
        (F.col("m_is_paid") & warning.isNull()).alias("is_paid"),
        F.col("m_date_paid").alias("date_paid"),
        blank_to_null(F.col("m_note")).alias("note"),
        warning.alias("warning"),
    )


def upsert_charges(charges: DataFrame, patches: DataFrame, reservations: DataFrame, checked: bool = False) -> Applied:
    """Apply patches keyed by (reservation_id, kind); a merged amount not above 0 deletes the row.

    Patches naming a key twice, or a booking that does not exist, are refused. With ``checked``,
    those of cancelled bookings are refused too, and the rest are saved with the paid flag and
    note that ``validate_charge_patches`` gives them.
    """
    once, repeated = split_repeated_keys(patches, ["reservation_id", "kind"])
    ids = reservations.select(F.col("id").alias("reservation_id"))
    unknown = once.join(ids, "reservation_id", "left_anti").withColumn("reason", F.lit("unknown reservation"))
    good, refused = once.join(ids, "reservation_id", "left_semi"), repeated.unionByName(unknown)
    is_paid, note = F.col("m_is_paid"), F.col("m_note")
    if checked:
        cancelled = cancelled_ids(reservations)
        refused = refused.unionByName(
            good.join(cancelled, "reservation_id", "left_semi").withColumn("reason", F.lit("booking is cancelled"))
        )
        good = good.join(cancelled, "reservation_id", "left_anti")
        is_paid, note = is_paid & _patch_warning().isNull(), blank_to_null(note)
    m = _merged_patch(good, charges)
    merged = m.select(
        F.col("s_id").alias("id"), "reservation_id", "kind", F.col("m_amount").alias("amount"),
        F.col("m_date_paid").alias("date_paid"), is_paid.alias("is_paid"), note.alias("note"),
    )
    untouched = charges.join(good.select("reservation_id", "kind"), ["reservation_id", "kind"], "left_anti")
    kept = merged.filter(F.col("amount") > 0)
    updated = kept.filter(F.col("id").isNotNull())
    created = with_fresh_ids(kept.filter(F.col("id").isNull()).drop("id"), charges)
    table = untouched.select(*CHARGE_COLUMNS).unionByName(updated.select(*CHARGE_COLUMNS)).unionByName(
        created.select(*CHARGE_COLUMNS)
    )
    return Applied(table, refused)


def _default_amount(kind: Column, nights: Column, st: str = "_s") -> Column:
    """A charge kind's current default on a booking: per-night kinds times the stored nights (0
    when nights <= 0), others their setting; rounded half up to 3 decimals."""
    rate = F.when(kind == "watchman", F.col(f"{st}.rate_watchman")).when(kind == "water", F.col(f"{st}.rate_water")) \
        .when(kind == "fruits", F.col(f"{st}.rate_fruits")).when(kind == "drycleaning", F.col(f"{st}.rate_drycleaning"))
    raw = F.when(kind == "watchman", F.when(nights > 0, rate * nights).otherwise(F.lit(0))).otherwise(rate)
    return round_half_up(raw.cast("decimal(38,6)"), 3).cast(MONEY)


def apply_charge_defaults(charges: DataFrame, chosen: DataFrame, reservations: DataFrame, meta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reprice chosen (reservation_id, kind) charges to the current default, keeping paid state,
    paid date and note. Only known kinds on uncancelled bookings; a default of 0 changes nothing.

    Returns (new charges table, one row per chosen charge with old and new amount).
    """
    st = F.broadcast(settings(meta)).alias("_s")
    live = reservations.filter(~is_cancelled(F.col("status"))).select(F.col("id").alias("reservation_id"), "nights")
    keys = chosen.select("reservation_id", "kind").distinct()
    picked = (
        charges.filter(F.col("kind").isin(*KIND_KEYS))
        .join(keys, ["reservation_id", "kind"], "left_semi")
        .join(live, "reservation_id", "inner")
        .crossJoin(st)
    )
    default = _default_amount(F.col("kind"), F.col("nights"))
    report = picked.select(
        "id", "reservation_id", "kind", F.col("amount").alias("old_amount"),
        F.when(default == 0, F.col("amount")).otherwise(default).cast(MONEY).alias("new_amount"),
    )
    repriced = charges.join(report.select("id", "new_amount"), "id", "left").select(
        *[F.coalesce(F.col("new_amount"), F.col("amount")).alias("amount") if c == "amount" else F.col(c) for c in CHARGE_COLUMNS]
    )
    return repriced, report


def charge_slots(charges: DataFrame, chosen: DataFrame, reservations: DataFrame, meta: DataFrame) -> DataFrame:
    """For chosen uncancelled bookings, one row per charge kind: the stored charge (or 0, unpaid,
    no date, no note), the current default and whether they differ. Optional kinds appear only
    when the booking holds one.

    Each chosen booking is expanded into its four kinds in place (no join for the kinds).
    """
    kinds = F.array(*[F.struct(F.lit(k.key).alias("kind"), F.lit(k.optional).alias("optional")) for k in CHARGE_KINDS])
    live = reservations.filter(~is_cancelled(F.col("status"))).select(F.col("id").alias("reservation_id"), "nights")
    picked = live.join(chosen.select("reservation_id").distinct(), "reservation_id", "left_semi")
    slots = picked.select("*", F.inline(kinds)).join(
        charges.select("reservation_id", "kind", F.col("amount").alias("_amount"), F.col("is_paid").alias("_paid"),
                       F.col("date_paid").alias("_date"), F.col("note").alias("_note"), F.lit(True).alias("_stored")),
        ["reservation_id", "kind"], "left",
    ).filter(~F.col("optional") | F.col("_stored").isNotNull())
    st = F.broadcast(settings(meta)).alias("_s")
    default = _default_amount(F.col("kind"), F.col("nights"))
    stored = F.coalesce(F.col("_amount"), F.lit(0).cast(MONEY)).cast(MONEY)
    return slots.crossJoin(st).select(
        "reservation_id", "kind", stored.alias("stored_amount"),
        F.coalesce(F.col("_paid"), F.lit(False)).alias("is_paid"),
        F.col("_date").alias("date_paid"), F.col("_note").alias("note"),
        default.alias("default_amount"),
        (F.abs(stored - default) > F.lit(0.0005)).alias("differs"),
    )


def toggle_optional_charges(charges: DataFrame, toggles: DataFrame, reservations: DataFrame, meta: DataFrame,
                            kind: str = "drycleaning") -> tuple[DataFrame, DataFrame]:
    """Switch an optional charge on (default amount, unpaid) or off (deleted) for many bookings.

    ``toggles`` has (reservation_id, on). Missing or cancelled bookings are ignored. Returns
    (new charges table, one row per toggle that changed something: reservation_id, action, amount).
    """
    live = reservations.filter(~is_cancelled(F.col("status"))).select(F.col("id").alias("reservation_id"))
    t = toggles.join(live, "reservation_id", "left_semi")
    stored = charges.filter(F.col("kind") == kind).select("reservation_id", F.col("id").alias("s_id"), F.col("amount").alias("s_amount"))
    j = t.join(stored, "reservation_id", "left")
    rate = F.col(f"rate_{kind}")
    st = F.broadcast(settings(meta).select(round_half_up(rate, 3).cast(MONEY).alias("_default")))
    j = j.crossJoin(st)
    added = j.filter(F.col("on") & F.col("s_id").isNull() & (F.col("_default") > 0))
    removed = j.filter(~F.col("on") & F.col("s_id").isNotNull())
    new_rows = with_fresh_ids(
        added.select(
            "reservation_id", F.lit(kind).alias("kind"), F.col("_default").alias("amount"),
            F.lit(None).cast("date").alias("date_paid"), F.lit(False).alias("is_paid"), F.lit(None).cast("string").alias("note"),
        ),
        charges,
    )
    table = charges.join(removed.select(F.col("s_id").alias("id")), "id", "left_anti").select(*CHARGE_COLUMNS).unionByName(
        new_rows.select(*CHARGE_COLUMNS)
    )
    report = added.select("reservation_id", F.lit("added").alias("action"), F.col("_default").alias("amount")).unionByName(
        removed.select("reservation_id", F.lit("removed").alias("action"), F.col("s_amount").alias("amount"))
    )
    return table, report


# ---------------------------------------------------------------- bookings


def with_payout_change(reservations: DataFrame, changes: DataFrame) -> DataFrame:
    """``reservations`` with ``payout_change``, the change that names the booking; NULL if none or several do."""
    once, _ = split_repeated_keys(changes, ["id"])
    return reservations.join(once.select("id", F.struct("received", "payout_date").alias("payout_change")), "id", "left")


def set_payouts(reservations: DataFrame) -> DataFrame:
    """Carry out each booking's ``payout_change``, unless the booking is cancelled, and drop that column."""
    hit = F.col("payout_change").isNotNull() & ~is_cancelled(F.col("status"))
    date = F.col("payout_change.payout_date")
    new = {"payout_received": F.coalesce("payout_change.received", F.lit(False)) & date.isNotNull(), "payout_date": date}
    return reservations.select(*[
        F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in reservations.columns if c != "payout_change"
    ])


def update_payouts(reservations: DataFrame, changes: DataFrame) -> Applied:
    """Set payout flags and dates. Received without a date is stored as not received; a date is
    kept without the flag. Repeated ids, unknown ids and cancelled bookings are refused."""
    once, repeated = split_repeated_keys(changes, ["id"])
    state = reservations.select("id", is_cancelled(F.col("status")).alias("_c"))
    j = once.join(state, "id", "left")
    unknown = j.filter(F.col("_c").isNull()).drop("_c").withColumn("reason", F.lit("unknown reservation"))
    cancelled = j.filter(F.col("_c")).drop("_c").withColumn("reason", F.lit("booking is cancelled"))
    return Applied(set_payouts(with_payout_change(reservations, changes)), repeated.unionByName(unknown).unionByName(cancelled))


def update_booking_notes(reservations: DataFrame, changes: DataFrame) -> Applied:
    """Set the user's notes: trimmed, blank to NULL; cancelled bookings accepted. Repeated and
    unknown ids are refused."""
    once, repeated = split_repeated_keys(changes, ["id"])
    ids = reservations.select("id")
    unknown = once.join(ids, "id", "left_anti").withColumn("reason", F.lit("unknown reservation"))
    good = once.join(ids, "id", "left_semi").select("id", blank_to_null(F.col("notes")).alias("_notes"), F.lit(True).alias("_hit"))
    out = reservations.join(good, "id", "left")
    cols = [
        F.when(F.col("_hit"), F.col("_notes")).otherwise(F.col("notes")).alias("notes") if c == "notes" else F.col(c)
        for c in reservations.columns
    ]
    return Applied(out.select(*cols), repeated.unionByName(unknown))


def delete_reservations(ledger: Ledger, doomed_ids: DataFrame) -> Ledger:
    """Remove bookings and every charge pointing to them. Nothing records the deletion, so a
    later import of the same code brings the booking back as new."""
    ids = doomed_ids.select("id").distinct()
    res = ledger.reservations.join(ids, "id", "left_anti")
    ch = ledger.booking_charges.join(ids.withColumnRenamed("id", "reservation_id"), "reservation_id", "left_anti")
    return ledger.replace(reservations=res, booking_charges=ch)


# ---------------------------------------------------------------- expenses and notes

EXPENSE_RULES = (
    "Enter an amount greater than zero",
    "Pick a date for this expense",
    'Say what the "Other" expense was',
    'Enter the date it was paid, or untick "payment processed"',
)


def validate_expense_saves(changes: DataFrame) -> DataFrame:
    """Every 'save' row with its first failing rule (NULL when valid); detail and note trimmed."""
    saves = changes.filter(F.col("op") == "save")
    reason = (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit(EXPENSE_RULES[0]))
        .when(F.col("expense_date").isNull(), F.lit(EXPENSE_RULES[1]))
        .when((F.col("category") == "Other") & is_blank(F.col("detail")), F.lit(EXPENSE_RULES[2]))
        .when(F.coalesce(F.col("is_paid"), F.lit(False)) & F.col("date_paid").isNull(), F.lit(EXPENSE_RULES[3]))
    )
    return saves.select(
        "id", "category", blank_to_null(F.col("detail")).alias("detail"), "listing_id", "amount", "expense_date",
        "date_paid", "is_paid", blank_to_null(F.col("note")).alias("note"), reason.alias("reject_reason"),
    )


def apply_expense_changes(expenses: DataFrame, changes: DataFrame) -> Applied:
    """Insert saves without an id, replace whole rows by id, delete by id.

    Invalid saves and every row of an id named more than once are refused; an unknown id
    does nothing.
    """
    with_id = changes.filter(F.col("id").isNotNull())
    no_id = changes.filter(F.col("id").isNull())
    once, repeated = split_repeated_keys(with_id, ["id"], "id repeated in the batch")
    checked = validate_expense_saves(once.unionByName(no_id))
    invalid = checked.filter(F.col("reject_reason").isNotNull()).select(
        F.lit("save").alias("op"), *EXPENSE_COLUMNS, F.col("reject_reason").alias("reason")
    )
    saves = checked.filter(F.col("reject_reason").isNull()).select(
        *[F.coalesce(F.col("is_paid"), F.lit(False)).alias("is_paid") if c == "is_paid" else F.col(c) for c in EXPENSE_COLUMNS]
    )
    replace = saves.filter(F.col("id").isNotNull()).join(expenses.select("id"), "id", "left_semi")
    inserts = with_fresh_ids(saves.filter(F.col("id").isNull()).drop("id"), expenses)
    deletes = once.filter(F.col("op") == "delete").select("id")
    touched = replace.select("id").unionByName(deletes)
    table = (
        expenses.join(touched, "id", "left_anti").select(*EXPENSE_COLUMNS)
        .unionByName(replace.select(*EXPENSE_COLUMNS))
        .unionByName(inserts.select(*EXPENSE_COLUMNS))
    )
    refused = repeated.select("op", *EXPENSE_COLUMNS, "reason").unionByName(invalid)
    return Applied(table, refused)


def apply_note_changes(notes: DataFrame, changes: DataFrame, at: dt.datetime) -> Applied:
    """Add notes (trimmed, non-blank, both stamps ``at``), edit them (body as given, updated_at
    moves to ``at``) and delete them. Every row of an id named more than once is refused."""
    stamp = F.lit(at).cast("timestamp")
    with_id = changes.filter(F.col("id").isNotNull())
    once, repeated = split_repeated_keys(with_id, ["id"], "id repeated in the batch")
    adds = changes.filter(F.col("id").isNull() & (F.col("op") == "save")).select(trim_ws(F.col("body")).alias("body")).filter(
        F.col("body").isNotNull() & (F.col("body") != "")
    )
    new_rows = with_fresh_ids(adds.select("body", stamp.alias("created_at"), stamp.alias("updated_at")), notes)
    edits = once.filter(F.col("op") == "save").select("id", F.coalesce(F.col("body"), F.lit("")).alias("_body"), F.lit(True).alias("_hit"))
    deletes = once.filter(F.col("op") == "delete").select("id")
    kept = notes.join(deletes, "id", "left_anti").join(edits, "id", "left")
    edited = kept.select(
        "id",
        F.when(F.col("_hit"), F.col("_body")).otherwise(F.col("body")).alias("body"),
        "created_at",
        F.when(F.col("_hit"), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    return Applied(edited.unionByName(new_rows.select(*NOTE_COLUMNS)), repeated)


# ---------------------------------------------------------------- upkeep


def purge_cancelled_charges(charges: DataFrame, reservations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(charges without those of cancelled bookings, the purged rows). Paid ones go too."""
    gone = cancelled_ids(reservations)
    return charges.join(gone, "reservation_id", "left_anti"), charges.join(gone, "reservation_id", "left_semi")


def sweep_nonpositive(ledger: Ledger) -> tuple[Ledger, DataFrame]:
    """Remove charges and expenses whose amount is NULL or not above 0; list what went."""
    ok = F.coalesce(F.col("amount") > 0, F.lit(False))
    swept = ledger.booking_charges.filter(~ok).select(F.lit("booking_charges").alias("source_table"), "id", "amount").unionByName(
        ledger.expenses.filter(~ok).select(F.lit("expenses").alias("source_table"), "id", "amount")
    )
    return ledger.replace(booking_charges=ledger.booking_charges.filter(ok), expenses=ledger.expenses.filter(ok)), swept


def reclassify_tips(ledger: Ledger, ids_above: int = 0) -> tuple[Ledger, DataFrame, DataFrame]:
    """Move legacy 'tips' charges into expenses as 'Watchman Tips' while schema_version < 2.

    Returns (new ledger, moved rows as charge_id plus the new expense's columns, quarantined
    tips that have no date to carry and so stay where they are). The version check is part of
    the plan (a one-row settings side), so an up-to-date ledger yields no rows.
    """
    st = F.broadcast(settings(ledger.meta).select((F.col("schema_version") < F.lit(SCHEMA_VERSION)).alias("_due")))
    tips = ledger.booking_charges.filter(F.col("kind") == "tips").crossJoin(st).filter(F.col("_due")).drop("_due")
    res = ledger.reservations.select(
        F.col("id").alias("reservation_id"), F.col("listing_id").alias("_listing"), "confirmation_code",
        F.col("end_date").alias("_end"), F.col("start_date").alias("_start"),
    )
    j = materialize(tips.filter(F.col("amount") > 0).join(res, "reservation_id", "inner"))
    when = F.coalesce(F.col("date_paid"), F.col("_end"), F.col("_start"))
    movable = j.filter(when.isNotNull())
    stuck = j.filter(when.isNull()).select(*CHARGE_COLUMNS).withColumn("reason", F.lit("no date to carry over"))
    moved = movable.select(
        F.col("id").alias("charge_id"),
        F.lit("Watchman Tips").alias("category"),
        F.lit(None).cast("string").alias("detail"),
        F.col("_listing").alias("listing_id"),
        "amount",
        when.alias("expense_date"),
        "date_paid",
        "is_paid",
        trim_ws(F.concat(F.coalesce(F.col("note"), F.lit("")), F.lit(" (moved from booking "), F.col("confirmation_code"), F.lit(")"))).alias("note"),
    )
    new_expenses = with_fresh_ids(moved.drop("charge_id"), ledger.expenses, above=ids_above)
    # Only tips can go, so no other charge takes part in a join.
    others = ledger.booking_charges.crossJoin(st).filter(~(F.col("kind").eqNullSafe("tips") & F.col("_due"))).select(*CHARGE_COLUMNS)
    charges = others.unionByName(stuck.select(*CHARGE_COLUMNS))
    expenses = ledger.expenses.select(*EXPENSE_COLUMNS).unionByName(new_expenses.select(*EXPENSE_COLUMNS))
    return ledger.replace(booking_charges=charges, expenses=expenses), moved, stuck


def complete_settings(meta: DataFrame) -> DataFrame:
    """Add every missing setting with its default (existing values kept) and record the current
    schema version."""
    spark = meta.sparkSession
    defaults = spark.createDataFrame(list(DEFAULT_SETTINGS), "k string, v string")
    kept = meta.filter(F.col("k") != "schema_version")
    missing = defaults.join(kept.select("k"), "k", "left_anti")
    version = spark.createDataFrame([("schema_version", str(SCHEMA_VERSION))], "k string, v string")
    return kept.select("k", "v").unionByName(missing).unionByName(version)


def save_settings(meta: DataFrame, changed: DataFrame) -> DataFrame:
    """``meta`` with the settings of ``changed`` (k, v) replaced or added, all others kept.

    Charge defaults are read like export money and stored as plain numbers; a blank currency
    becomes the default one. Of a setting given more than once the greatest text counts.
    """
    amounts = [kind.setting for kind in CHARGE_KINDS]
    number = F.regexp_replace(parse_amount(F.col("v")).cast("string"), r"\.?0+$", "")
    value = (
        F.when(F.col("k").isin(amounts), number)
        .when(F.col("k") == "currency", F.coalesce(blank_to_null(F.col("v")), F.lit(dict(DEFAULT_SETTINGS)["currency"])))
        .otherwise(F.col("v"))
    )
    new = changed.groupBy("k").agg(F.max("v").alias("v")).select("k", value.alias("v"))
    return meta.select("k", "v").join(new.select("k"), "k", "left_anti").unionByName(new)


def charges_off_default(charges: DataFrame, reservations: DataFrame, meta: DataFrame) -> DataFrame:
    """Recorded charges of known kinds on uncancelled bookings whose amount isn't the default in
    force. A default of 0 says nothing about a charge."""
    live = reservations.filter(~is_cancelled(F.col("status"))).select(F.col("id").alias("reservation_id"), "nights")
    rows = charges.filter(F.col("kind").isin(*KIND_KEYS)).join(live, "reservation_id").crossJoin(F.broadcast(settings(meta)).alias("_s"))
    rows = rows.withColumn("default_amount", _default_amount(F.col("kind"), F.col("nights")))
    off = (F.col("default_amount") != 0) & (F.abs(F.col("amount") - F.col("default_amount")) > F.lit("0.0005").cast("decimal(5,4)"))
    return rows.filter(off).select("id", "reservation_id", "kind", "amount", "default_amount")


def add_user_columns(reservations: DataFrame) -> DataFrame:
    """Give a legacy reservations table the user-owned columns it lacks (false, NULL, NULL)."""
    defaults = {
        "payout_received": F.lit(False),
        "payout_date": F.lit(None).cast("date"),
        "notes": F.lit(None).cast("string"),
    }
    for name, value in defaults.items():
        if name not in reservations.columns:
            reservations = reservations.withColumn(name, value)
    return reservations.select(*[f.name for f in SCHEMAS["reservations"].fields])


def upgrade_ledger(ledger: Ledger, ids_above: int = 0) -> tuple[Ledger, DataFrame]:
    """Bring an older ledger up to date, in order: user-owned columns, sweep, purge, tips,
    settings. Returns the new ledger and one row per removed or moved row, under the first step
    that took it. Expenses made from tips get ids above ``ids_above``. Running it again on its own
    result changes nothing."""
    ledger = ledger.replace(reservations=add_user_columns(ledger.reservations))
    ledger, swept = sweep_nonpositive(ledger)
    charges, purged = purge_cancelled_charges(ledger.booking_charges, ledger.reservations)
    ledger = ledger.replace(booking_charges=charges)
    before_tips = ledger.booking_charges
    ledger, moved, _ = reclassify_tips(ledger, ids_above)
    is_tips = F.col("kind") == "tips"
    dropped_tips = before_tips.filter(is_tips).join(ledger.booking_charges.filter(is_tips).select("id"), "id", "left_anti").select("id")
    moved_ids = moved.select(F.col("charge_id").alias("id"), F.lit("moved").alias("action"))
    other = dropped_tips.join(moved_ids, "id", "left_anti").select("id", F.lit("removed").alias("action"))
    log = (
        swept.select("source_table", F.col("id").alias("source_id"), F.lit("swept").alias("action"))
        .unionByName(purged.select(F.lit("booking_charges").alias("source_table"), F.col("id").alias("source_id"), F.lit("purged").alias("action")))
        .unionByName(moved_ids.unionByName(other).select(F.lit("booking_charges").alias("source_table"), F.col("id").alias("source_id"), "action"))
    )
    return ledger.replace(meta=complete_settings(ledger.meta)), log
