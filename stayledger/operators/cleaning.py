"""Cleaning of export records into typed staging rows: amounts, currency, dates, nights, text.

All of it is column expressions over whole tables of records; the only per-file decision (the
day/month order of numeric dates) is a grouped aggregate over each file's first 300 records,
joined back by path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.dates import day_first_evidence, with_export_dates
from stayledger.functions.money import currency_of, round_count, round_half_up, with_amounts
from stayledger.functions.text import blank_to_null, trim_ws
from stayledger.model import MONEY

DATE_SAMPLE = 300
COUNTS = ("adults", "children", "infants", "nights")
UNKNOWN_LISTING = "Unknown listing"

STAGED_COLUMNS = (
    "path", "line", "confirmation_code", "listing_name", "status", "guest_name", "contact", "adults",
    "children", "infants", "start_date", "end_date", "nights", "booked_date", "earnings", "currency",
    "imported_at",
)


def date_order(cells: DataFrame, first_records: int | None = DATE_SAMPLE) -> DataFrame:
    """(path, day_first) from the start and end cells of each file's data records.

    ``first_records`` limits the evidence to a file's first records; with None all of them count.

    Day-first only when some numeric date has a first part above 12 and second at most 12, and
    none shows the reverse.
    """
    sample = cells.filter(F.col("line") <= first_records + 1) if first_records else cells
    s_day, s_month = day_first_evidence(F.col("raw_start_date"))
    e_day, e_month = day_first_evidence(F.col("raw_end_date"))
    per_file = sample.groupBy("path").agg(
        F.bool_or(s_day | e_day).alias("_day"), F.bool_or(s_month | e_month).alias("_month")
    )
    return per_file.select("path", (F.col("_day") & ~F.col("_month")).alias("day_first"))


def with_dates(cells: DataFrame) -> DataFrame:
    """Records with the file's day_first and their parsed start, end and booked dates."""
    j = cells.join(date_order(cells, DATE_SAMPLE), "path", "left")
    day_first = F.coalesce(F.col("day_first"), F.lit(False))
    return with_export_dates(
        j, {"start_date": "raw_start_date", "end_date": "raw_end_date", "booked_date": "raw_booked_date"}, day_first
    )


def reject_reason(code_raw, start_date, start_raw):
    """First failing check of a record: no code, then an unreadable start date; NULL when fine."""
    return (
        F.when(trim_ws(code_raw) == "", F.lit("no confirmation code"))
        .when(start_date.isNull(), F.concat(F.lit('unreadable start date "'), start_raw, F.lit('"')))
    )


def derive_nights(stated, start, end):
    """The stated count unless it is 0; else check-out minus check-in, at least 0, 0 without dates."""
    between = F.when(start.isNotNull() & end.isNotNull(), F.greatest(F.datediff(end, start), F.lit(0))).otherwise(F.lit(0))
    return F.when(stated != 0, stated).otherwise(between).cast("int")


def unfit_cells(cells: dict[str, tuple[Column, Column]]) -> Column:
    """``field: cell`` of each number whose value, the first of its pair, is too long to be stored."""
    found = [F.when(value.isNull(), F.concat(F.lit(f"{field}: "), raw)) for field, (value, raw) in cells.items()]
    return F.array_compact(F.array(*found))


def stage(cells: DataFrame, default_currency: DataFrame) -> DataFrame:
    """Every data record as a typed staging row, with ``reject`` (NULL when accepted) and
    ``raw`` (what a quarantine shows) beside the documented staging columns.

    ``default_currency`` is a one-row frame holding ``currency``; it is broadcast.
    A number too long for its column is stored as 0, like other unusable text, and its cell is named
    in ``unfit``. ``imported_at`` is left NULL here and stamped by ``stamp_run`` once per run, outside this
    wide projection, so its generated code is the same from run to run.
    """
    d = with_dates(cells).crossJoin(F.broadcast(default_currency.select(F.col("currency").alias("_default_currency"))))
    d = with_amounts(d, {f"_{c}": f"raw_{c}" for c in ("earnings", *COUNTS)})
    d = d.select(
        *[c for c in d.columns if c not in [f"_{n}" for n in ("earnings", *COUNTS)]],
        round_half_up(F.col("_earnings"), 3).try_cast(MONEY).alias("_earnings"), *[round_count(F.col(f"_{c}")).alias(f"_{c}") for c in COUNTS],
    )
    reason = reject_reason(F.col("raw_confirmation_code"), F.col("start_date"), F.col("raw_start_date"))
    raw = F.when(trim_ws(F.col("raw_confirmation_code")) == "", F.array_join(F.col("cells"), " | ")).otherwise(
        trim_ws(F.col("raw_confirmation_code"))
    )
    listing = trim_ws(F.col("raw_listing"))
    return d.select(
        "path", "line",
        trim_ws(F.col("raw_confirmation_code")).alias("confirmation_code"),
        F.when(listing == "", F.lit(UNKNOWN_LISTING)).otherwise(listing).alias("listing_name"),
        blank_to_null(F.col("raw_status")).alias("status"),
        blank_to_null(F.col("raw_guest_name")).alias("guest_name"),
        blank_to_null(F.col("raw_contact")).alias("contact"),
        *[F.coalesce(f"_{c}", F.lit(0)).alias(c) for c in ("adults", "children", "infants")],
        "start_date", "end_date",
        derive_nights(F.coalesce("_nights", F.lit(0)), F.col("start_date"), F.col("end_date")).alias("nights"),
        "booked_date",
        F.coalesce("_earnings", F.lit(0).cast(MONEY)).alias("earnings"),
        F.coalesce(currency_of(F.col("raw_earnings")), F.col("_default_currency")).alias("currency"),
        F.lit(None).cast("timestamp").alias("imported_at"),
        reason.alias("reject"),
        raw.alias("raw"),
        unfit_cells({c: (F.col(f"_{c}"), F.col(f"raw_{c}")) for c in ("earnings", *COUNTS)}).alias("unfit"),
        F.col("raw_start_date"),
        F.col("raw_earnings"),
        F.col("day_first"),
    )


def stamp_run(staged: DataFrame, imported_at: dt.datetime) -> DataFrame:
    """Give every staged row the run's one import instant."""
    return staged.withColumn("imported_at", F.lit(imported_at).cast("timestamp"))


def first_of_key(accepted: DataFrame) -> DataFrame:
    """Accepted records with ``first_line``: the smallest line of their (listing, code) key in
    the same file. A grouped minimum joined back on the key, so a key repeated many times is
    aggregated map-side and split across tasks by adaptive execution on the join."""
    firsts = accepted.groupBy("path", "listing_name", "confirmation_code").agg(F.min("line").alias("first_line"))
    return accepted.join(firsts, ["path", "listing_name", "confirmation_code"], "inner")
