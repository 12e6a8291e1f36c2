"""Physical-plan checks: reports stay in the JVM, never form a cartesian product of two tables,
and push their filters and column selections down to the Parquet scans."""

from __future__ import annotations

import pytest

from stayledger.plans import reports, search

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

REPORT_JOBS = [
    reports.monthly, reports.yearly, reports.summary, reports.by_listing, reports.monthly_by_listing,
    reports.reservation_ledger, reports.charge_summary, reports.charge_periods, reports.period_comparison,
    reports.scope_presets, search.reservation_search, search.expense_totals,
]


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=[j.__name__ for j in REPORT_JOBS])
def test_reports_stay_in_the_jvm_without_cartesian_products(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "CartesianProduct" not in plan, plan


def test_scope_filters_reach_the_scan(spark, sf001):
    plan = plan_text(reports.scope_reservations(spark, sf001))
    scan = [line for line in plan.splitlines() if "reservations.parquet" in line][0]
    for pushed in ("GreaterThanOrEqual(end_date,2024-03-01)", "LessThanOrEqual(end_date,2024-08-31)", "EqualTo(listing_id,1)"):
        assert pushed in scan, scan


def test_summary_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(reports.summary(spark, sf001))
    schemas = plan.split("ReadSchema: ")[1:]
    assert len(schemas) >= 3
    for schema in schemas:
        cols = schema.split(">")[0]
        assert "guest_name" not in cols and "notes" not in cols and "contact" not in cols, cols
