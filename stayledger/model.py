"""Data model: ledger schemas, the Ledger value, the report Scope and fixed domain lists."""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
MONEY_SUM = T.DecimalType(38, 3)

LEDGER_TABLES = ("meta", "listings", "reservations", "booking_charges", "expenses", "notes")

SCHEMAS: dict[str, T.StructType] = {
    "meta": T.StructType([
        T.StructField("k", T.StringType(), False),
        T.StructField("v", T.StringType()),
    ]),
    "listings": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
    ]),
    "reservations": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("confirmation_code", T.StringType(), False),
        T.StructField("listing_id", T.LongType(), False),
        T.StructField("status", T.StringType()),
        T.StructField("guest_name", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("adults", T.IntegerType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("infants", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("nights", T.IntegerType()),
        T.StructField("booked_date", T.DateType()),
        T.StructField("earnings", MONEY, False),
        T.StructField("currency", T.StringType()),
        T.StructField("imported_at", T.TimestampType()),
        T.StructField("payout_received", T.BooleanType(), False),
        T.StructField("payout_date", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]),
    "booking_charges": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("reservation_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("amount", MONEY, False),
        T.StructField("date_paid", T.DateType()),
        T.StructField("is_paid", T.BooleanType(), False),
        T.StructField("note", T.StringType()),
    ]),
    "expenses": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("detail", T.StringType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("amount", MONEY, False),
        T.StructField("expense_date", T.DateType(), False),
        T.StructField("date_paid", T.DateType()),
        T.StructField("is_paid", T.BooleanType(), False),
        T.StructField("note", T.StringType()),
    ]),
    "notes": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("body", T.StringType(), False),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}

# Reservation columns owned by the export: overwritten when a booking is re-imported.
EXPORT_OWNED_FIELDS = (
    "status", "guest_name", "contact", "adults", "children", "infants",
    "start_date", "end_date", "nights", "booked_date", "earnings", "currency",
)
# Display labels of the export-owned fields, in the same order.
EXPORT_FIELD_LABELS = {
    "status": "Status", "guest_name": "Guest", "contact": "Contact", "adults": "Adults",
    "children": "Children", "infants": "Infants", "start_date": "Check-in",
    "end_date": "Check-out", "nights": "Nights", "booked_date": "Booked",
    "earnings": "Earnings", "currency": "Currency",
}
# Reservation columns owned by the user: an import never writes them.
USER_OWNED_FIELDS = ("payout_received", "payout_date", "notes")


@dataclass(frozen=True)
class ChargeKind:
    key: str
    label: str
    setting: str
    default: float
    per_night: bool
    optional: bool


# Per-booking charge kinds in report order: key, label, setting name, default amount,
# whether it is multiplied by the nights, and whether it is optional (never seeded on import).
CHARGE_KINDS = (
    ChargeKind("watchman", "Watchman profit", "watchman_rate", 2, True, False),
    ChargeKind("water", "Water bottles", "default_water", 1, False, False),
    ChargeKind("fruits", "Fruits", "default_fruits", 3, False, False),
    ChargeKind("drycleaning", "Dry cleaning", "default_drycleaning", 20, False, True),
)
KIND_KEYS = tuple(k.key for k in CHARGE_KINDS)
KIND_LABELS = {k.key: k.label for k in CHARGE_KINDS}

# Settings every ledger carries, with the values filled in when missing.
DEFAULT_SETTINGS = (
    ("currency", "JD"),
    ("decimals", "3"),
    ("watchman_rate", "2"),
    ("default_water", "1"),
    ("default_fruits", "3"),
    ("default_drycleaning", "20"),
    ("revenue_basis", "start_date"),
)
SCHEMA_VERSION = 2

# Booking dates that can place a booking in a period.
BASES = ("start_date", "end_date", "booked_date")


@dataclass(frozen=True)
class Ledger:
    """The six stored tables, as DataFrames. Changes return a new Ledger."""

    meta: DataFrame
    listings: DataFrame
    reservations: DataFrame
    booking_charges: DataFrame
    expenses: DataFrame
    notes: DataFrame

    def replace(self, **tables: DataFrame) -> Ledger:
        return dataclasses.replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LEDGER_TABLES}


@dataclass(frozen=True)
class Scope:
    """What a report covers: an inclusive date range on a basis date, one listing, search text.

    Every part is optional. ``basis`` is the reservation date that places a booking in a
    period: ``start_date`` (check-in), ``end_date`` (check-out) or ``booked_date``.
    ``text`` is honoured by searches and exports, ignored by the analytics reports.
    """

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    listing_id: int | None = None
    basis: str = "start_date"
    text: str | None = None

    def __post_init__(self) -> None:
        if self.basis not in BASES:
            object.__setattr__(self, "basis", "start_date")

    @property
    def bounded(self) -> bool:
        return self.date_from is not None or self.date_to is not None
