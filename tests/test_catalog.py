"""A ledger in bucketed catalogue tables: same results, and no shuffle where bookings meet their charges."""

from __future__ import annotations

import uuid

from stayledger.operators.ledger_views import reservation_ledger
from stayledger.plans import reports, reports_sql
from stayledger.sources.catalog import ledger_tables, save_tables
from stayledger.sources.ledger_io import load_ledger
from tests.golden import write_golden
from tests.helpers import assert_same_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bookings_meet_their_charges_without_a_shuffle(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "ledger"))
    plain, name = load_ledger(spark, folder), f"ledger_{uuid.uuid4().hex}"
    save_tables(plain, name, str(tmp_path / "tables"), buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # So small a ledger would be broadcast whole; the few listings still may be.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = lambda ledger: plan_of(reservation_ledger(ledger.replace(listings=ledger.listings.hint("broadcast"))))
        assert "Exchange hashpartitioning" in joined(plain)
        assert "SortMergeJoin" in joined(ledger_tables(spark, name)) and "Exchange hashpartitioning" not in joined(ledger_tables(spark, name))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_job_equals_reference_sql(spark, sf001):
    assert_same_rows(reports.bucketed_reservation_ledger(spark, sf001), sf001, reports_sql.RESERVATION_LEDGER_SQL)
