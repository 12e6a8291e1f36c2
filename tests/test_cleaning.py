"""Cleaning expressions and the export file reader on small, odd inputs built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayledger.functions.dates import parse_export_date
from stayledger.functions.money import currency_of, fmt_number, fmt_tile, parse_amount, with_amounts
from stayledger.operators.reconcile import is_shortened
from stayledger.sources import exports

AMOUNTS = [
    ("jod 88.125", "88.125", "JOD"),
    ("US$2,000.75", "2000.75", "US"),
    ("€1.234,56", "1.23456", "€"),
    ("1.234.567", "1.234567", None),
    ("(12.5)", "-12.5", None),
    ("JD (12.5)", "12.5", "JD"),
    ("12-3", "-123", None),
    ("١٢۳", "123", None),
    ("1e3", "13", None),
    ("free", "0", "FRE"),
    (".", "0", None),
    ("", "0", None),
    ("0.1234565", "0.123457", None),
]


def test_amounts_and_currencies(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AMOUNTS], "raw string")
    got = {r.raw: (r.amount, r.cur) for r in df.select("raw", parse_amount(F.col("raw")).alias("amount"),
                                                          currency_of(F.col("raw")).alias("cur")).collect()}
    for text, amount, cur in AMOUNTS:
        assert got[text] == (Decimal(amount).quantize(Decimal("0.000001")), cur), text


def test_amount_columns_read_each_cell_once(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in AMOUNTS], "raw string")
    amounts = with_amounts(df, {"amount": "raw"}).select("raw", "amount", (F.col("amount") * 2).alias("twice"), (-F.col("amount")).alias("negated"))
    for r in amounts.collect():
        expected = {t: Decimal(a) for t, a, _ in AMOUNTS}[r.raw]
        assert (r.amount, r.twice, r.negated) == (expected, 2 * expected, -expected), r.raw
    plan = amounts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[^0-9.]") == 1


DATES = [
    ("2026-8-6T23:00", False, dt.date(2026, 8, 6)),
    ("03/04/2026", False, dt.date(2026, 3, 4)),
    ("03/04/2026", True, dt.date(2026, 4, 3)),
    ("25.12.69", False, dt.date(2069, 12, 25)),
    ("12-25-70", True, dt.date(1970, 12, 25)),
    ("Sept. 6, 2026", False, dt.date(2026, 9, 6)),
    ("6 August 2026", False, dt.date(2026, 8, 6)),
    ("13/13/2026", False, None),
    ("31/02/2026", True, None),
    ("soon", False, None),
    ("TBD", False, None),
    ("  ", False, None),
    ("2026/8/6", False, dt.date(2026, 8, 6)),
    ("8/6/2026 10:30", False, dt.date(2026, 8, 6)),
    ("6-Aug-2026", False, dt.date(2026, 8, 6)),
]


def test_dates(spark):
    df = spark.createDataFrame([(t, d) for t, d, _ in DATES], "raw string, day_first boolean")
    got = [r.d for r in df.select(parse_export_date(F.col("raw"), F.col("day_first")).alias("d")).collect()]
    assert got == [d for _, _, d in DATES]


NAMES = [
    ("Sam Lee Noor", "NOOR sam", True),
    ("Sam Lee Noor", "Sam Li", False),
    ("Sam Lee", "Lee Sam", False),
    ("Sam", "Sam Lee", False),
    ("Sam Lee Noor", None, False),
]


def test_shortened_names(spark):
    df = spark.createDataFrame(NAMES, "stored string, incoming string, expected boolean")
    for r in df.select("expected", is_shortened(F.col("incoming"), F.col("stored")).alias("got")).collect():
        assert r.got == r.expected


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("-1234.5"),), (Decimal("-0.0004"),), (Decimal("1234567.891"),),
                                (Decimal("123456.000"),), (Decimal("99999.999"),)], "x decimal(18,4)")
    got = [(r.t, r.tile) for r in df.select(fmt_number(F.col("x"), 3).alias("t"), fmt_tile(F.col("x")).alias("tile")).collect()]
    assert got == [("-1,234.500", "-1,234.500"), ("-0.000", "-0.000"), ("1,234,567.891", "1.23M"),
                   ("123,456.000", "123.5K"), ("99,999.999", "99,999.999")]


@pytest.mark.parametrize("text,delim,expected", [
    ("a,b\r\nc,d", ",", [["a", "b"], ["c", "d"]]),
    ("a;b\nc;d\n", ";", [["a", "b"], ["c", "d"]]),
    ("a\tb\rc\td\r", "\t", [["a", "b"], ["c", "d"]]),
    ("a|b\r\nc|d\ne|f\rg|h", "|", [["a", "b"], ["c", "d"], ["e", "f"], ["g", "h"]]),
    ("\ufeffh1,h2\r\n\"x,\"\"y\"\"\r\nz\",2\r\n", ",", [["h1", "h2"], ['x,"y"\nz', "2"]]),
    ("h1,h2\n5\" TV,ok\n", ",", [["h1", "h2"], ['5" TV', "ok"]]),
    ("h1,h2\n,\n  ,\t\nshort\nlong,a,b,c\n", ",", [["h1", "h2"], ["short"], ["long", "a", "b", "c"]]),
    ("only,header", ",", [["only", "header"]]),
    ("", ",", []),
])
def test_split_records(text, delim, expected):
    assert list(exports.split_records(text, delim)) == expected


def test_folder_profile_and_checks(spark):
    made_up = [
        ("a.csv", "\ufeffCode;Listing;Check-in;Nights\r\nK1;A;1/2/2026;1\nK2;A;13/2/2026;2\r\n"),
        ("b.csv", "Code,Listing\nK1,A\n"),
        ("c.csv", "Code|Listing|Arrival\n"),
        ("d.csv", "x,y\r\n"),
        ("e.csv", "none"),
    ]
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), b) for p, b in made_up], "path string, received_at timestamp, body string")
    prof = {r.path: (r.delimiter, r.has_bom, r.line_endings) for r in exports.profile_files(files).collect()}
    assert prof == {"a.csv": (";", True, "mixed"), "b.csv": (",", False, "LF"), "c.csv": ("|", False, "LF"),
                    "d.csv": (",", False, "CRLF"), "e.csv": (",", False, "none")}
    records = exports.read_records(files)
    positions = exports.header_positions(records)
    checks = {r.path: (r.status, r.missing, r.data_records) for r in exports.check_files(files, records, positions).collect()}
    assert checks == {"a.csv": ("ok", [], 2), "b.csv": ("missing", ["start_date"], 1), "c.csv": ("no data", [], 0),
                      "d.csv": ("no data", [], 0), "e.csv": ("no data", [], 0)}


def test_day_first_evidence_late_in_file_is_ignored(spark):
    from stayledger.operators.cleaning import date_order

    rows = [("f.csv", i + 2, "1/2/2026", "") for i in range(300)] + [("f.csv", 302, "13/2/2026", "")]
    cells = spark.createDataFrame(rows, "path string, line int, raw_start_date string, raw_end_date string")
    assert date_order(cells).first().day_first is False
    conflict = spark.createDataFrame([("g.csv", 2, "13/2/2026", "2/13/2026")], "path string, line int, raw_start_date string, raw_end_date string")
    assert date_order(conflict).first().day_first is False
