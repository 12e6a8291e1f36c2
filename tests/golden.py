"""A small hand-built ledger and import file with values worked out by hand.

Three listings (1 Alder, 2 Birch, 3 Cedar), four bookings, five charges and three expenses;
every booking has 2 adults, currency JD, no notes; settings are the defaults. The guests,
codes and phone numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from stayledger.model import SCHEMAS

D = dt.date.fromisoformat


def money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.001"))


RESERVATIONS = [
    # id, code, listing, status, guest, contact, start, end, nights, booked, earnings, received, payout date
    (1, "K1", 1, "Past guest", "Sam Lee Noor", "555-0101", "2026-01-30", "2026-02-02", 3, "2025-12-20", "300", True, "2026-02-03"),
    (2, "K2", 1, "Confirmed", "Robin", None, "2026-03-10", "2026-03-12", 2, "2026-02-01", "150.5", False, None),
    (3, "K3", 2, "Canceled by guest", "Jo Park", None, "2026-03-05", "2026-03-09", 4, "2026-01-10", "400", True, "2026-03-06"),
    (4, "K1", 2, None, None, None, "2026-03-20", None, 0, None, "0", False, None),
]
CHARGES = [
    (1, 1, "watchman", "6", True, "2026-02-02"),
    (2, 1, "water", "1", True, "2026-01-30"),
    (3, 1, "fruits", "3", False, None),
    (4, 2, "watchman", "4", True, "2026-04-01"),
    (5, 2, "drycleaning", "20", False, None),
]
EXPENSES = [
    (1, "Gas Bill", None, None, "10", "2026-01-15", True, "2026-02-05"),
    (2, "Other", "Keys", 1, "5", "2026-03-02", False, None),
    (3, "Other", "Paint", 2, "12.25", "2026-03-18", True, "2026-03-18"),
]
META = [("currency", "JD"), ("decimals", "3"), ("watchman_rate", "2"), ("default_water", "1"),
        ("default_fruits", "3"), ("default_drycleaning", "20"), ("revenue_basis", "start_date"), ("schema_version", "2")]

# A semicolon export with day-first dates, a blank record, a repeat, two rejects and a new listing.
IMPORT_FILE = "\r\n".join([
    "Code;Status;Guest;Phone;# of adults;Check-in;Check-out;# of nights;Booked;Property;Payout",
    "K1;Past guest;Sam;;2;30/01/2026;02/02/2026;3;2025-12-20;Alder;JD 300.000",
    "K2;Cancelled by host;Rob;;2;10/03/2026;13/03/2026;;2026-02-01;Alder;JD 150.500",
    ";;;;;;;;;;",
    'K5;Confirmed;"Kim; Ray";;1;05/04/2026;07/04/2026;;;Dune;$1,200.50',
    "K5;Confirmed;Kim;;1;05/04/2026;08/04/2026;;;Dune;$9",
    ";Confirmed;Lou;;1;06/04/2026;07/04/2026;1;;Dune;5",
    "K6;Confirmed;Max;;1;soon;;1;;Dune;5",
    "K7;Canceled;;;1;6 August 2026;;;;;(20)",
]) + "\r\n"


def write_golden(spark: SparkSession, folder: str, with_import: bool = True) -> str:
    """Write the golden ledger (and import file) as Parquet tables into ``folder``."""
    res = [
        (i, c, l, s, g, ct, 2, 0, 0, D(a), D(b) if b else None, n, D(bk) if bk else None, money(e), "JD",
         dt.datetime(2026, 1, 1), r, D(pd) if pd else None, None)
        for i, c, l, s, g, ct, a, b, n, bk, e, r, pd in RESERVATIONS
    ]
    tables = {
        "meta": spark.createDataFrame(META, SCHEMAS["meta"]),
        "listings": spark.createDataFrame([(1, "Alder"), (2, "Birch"), (3, "Cedar")], SCHEMAS["listings"]),
        "reservations": spark.createDataFrame(res, SCHEMAS["reservations"]),
        "booking_charges": spark.createDataFrame(
            [(i, r, k, money(a), D(d) if d else None, p, None) for i, r, k, a, p, d in CHARGES], SCHEMAS["booking_charges"]
        ),
        "expenses": spark.createDataFrame(
            [(i, c, dt_, l, money(a), D(e), D(dp) if dp else None, p, None) for i, c, dt_, l, a, e, p, dp in EXPENSES],
            SCHEMAS["expenses"],
        ),
        "notes": spark.createDataFrame([], SCHEMAS["notes"]),
    }
    if with_import:
        tables["export_files"] = spark.createDataFrame(
            [("exports/golden.csv", dt.datetime(2026, 4, 10), IMPORT_FILE)], "path string, received_at timestamp, body string"
        )
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
