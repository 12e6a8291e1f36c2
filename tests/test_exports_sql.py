"""Export sheets and the cost and label reports against their reference SQL."""

from __future__ import annotations

import pytest

from stayledger.plans import exports, exports_sql, reports
from tests.helpers import assert_same_rows

CASES = [
    (exports.export_expenses, exports_sql.EXPENSE_SHEET_SQL),
    (exports.export_charges, exports_sql.CHARGE_SHEET_SQL),
    (exports.export_notes, exports_sql.NOTES_SHEET_SQL),
    (reports.charge_share, exports_sql.CHARGE_SHARES_SQL),
    (reports.label_periods, exports_sql.PERIOD_LABELS_SQL),
    (reports.cost_breakdown, exports_sql.COST_BREAKDOWN_SQL),
    (exports.export_cost_breakdown, exports_sql.COST_BREAKDOWN_SHEET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sheet_matches_sql(spark, job, sql, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(job(spark, folder), folder, sql)


MORE = [
    (reports.report_totals, "reports_sql", "MONTHLY_WITH_TOTAL_SQL"),
    (exports.export_periods, "reports_sql", "MONTHLY_SHEET_SQL"),
]


@pytest.mark.parametrize("job,module,name", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_period_sheets_match_sql(spark, job, module, name, which):
    import importlib

    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    sql = getattr(importlib.import_module(f"stayledger.plans.{module}"), name)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_patch_validation_matches_sql(spark, which):
    from stayledger.plans import changes, changes_sql
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(changes.charge_validate(spark, folder), folder, changes_sql.VALIDATED_PATCHES_SQL)


CHANGE_CASES = [
    ("reservation_notes_update", "NOTES_AFTER_BATCH_SQL"),
    ("expense_validate", "VALIDATED_EXPENSE_SAVES_SQL"),
    ("reservation_charge_slots", "CHARGE_SLOTS_SQL"),
    ("charge_apply_default", "REPRICED_CHARGES_SQL"),
    ("charge_toggle_optional", "DRYCLEANING_TOGGLES_SQL"),
]


@pytest.mark.parametrize("job,name", CHANGE_CASES, ids=[c[0] for c in CHANGE_CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_change_jobs_match_sql(spark, job, name, which):
    from stayledger.plans import changes, changes_sql
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(getattr(changes, job)(spark, folder), folder, getattr(changes_sql, name))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_wide_sheet_tips_and_per_listing_months_match_sql(spark, which):
    from stayledger.plans import changes, changes_sql, reports_sql
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    assert_same_rows(exports.export_reservations(spark, folder), folder, exports_sql.RESERVATION_SHEET_SQL)
    assert_same_rows(changes.reclassify_tips(spark, folder), folder, changes_sql.MOVED_TIPS_SQL)
    assert_same_rows(reports.monthly_by_listing(spark, folder), folder, reports_sql.MONTHLY_PER_LISTING_SQL)
