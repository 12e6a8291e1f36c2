"""Comparison helpers: Spark results against DuckDB reference SQL, order ignored."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

LEDGER_VIEWS = ("meta", "listings", "reservations", "booking_charges", "expenses", "notes", "export_files",
                "charge_patches", "payout_changes", "reservation_note_changes", "expense_changes", "note_changes")


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LEDGER_VIEWS:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(df, folder: str, sql: str) -> None:
    cols, expected = duck(folder, sql)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = rows_of(df, cols)
    exp = [tuple(norm(v) for v in r) for r in expected]
    key = lambda r: repr(r)
    got_s, exp_s = sorted(got, key=key), sorted(exp, key=key)
    assert len(got_s) == len(exp_s), (len(got_s), len(exp_s))
    for g, e in zip(got_s, exp_s):
        assert g == e, (cols, g, e)
