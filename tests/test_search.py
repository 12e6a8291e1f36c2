"""Search and list jobs against their reference SQL."""

from __future__ import annotations

import pytest

from stayledger.plans import search, search_sql
from tests.helpers import assert_same_rows

CASES = [
    (search.reservation_search, search_sql.BOOKING_SEARCH_SQL),
    (search.reservation_totals, search_sql.BOOKING_SEARCH_TOTALS_SQL),
    (search.reservation_sort, search_sql.BOOKINGS_BY_LISTING_SQL),
    (search.expense_search, search_sql.EXPENSE_SEARCH_SQL),
    (search.expense_totals, search_sql.EXPENSE_SEARCH_TOTALS_SQL),
    (search.notes_search, search_sql.NOTES_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_like_pattern_wildcards_and_ascii_folding(spark):
    from pyspark.sql import functions as F

    from stayledger.functions.text import like_contains

    df = spark.createDataFrame([("Hat",), ("ÀHA",), ("a%b",), ("axb",), (None,), ("h\na",)], "t string")
    got = lambda q: sorted(r.t for r in df.filter(like_contains(F.col("t"), q)).collect())
    assert got("ha") == ["Hat", "ÀHA"]
    assert got("a%b") == ["a%b", "axb"]
    assert got("a_b") == ["a%b", "axb"]
    assert got("h_a") == ["h\na"]
    assert got("à") == []
