"""Plan shapes that matter at scale."""

import pytest

from cohortlens.constants import DEFAULT_SELECTION, FAMILY_CODE, FAMILY_SELECTION
from cohortlens.operators.selection import Selection, primary_rows
from cohortlens.plans import batch as B
from cohortlens.plans import reports as R
from cohortlens.plans.refresh import prepare_charge_records


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Other modules cache tables; a cached match would replace the scans inspected here.
    spark.catalog.clearCache()


def executed(df):
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        R.related_charges_report,
        R.cohort_summary,
        R.dashboard_insights,
        R.screened_defendant_timelines,
        R.defendant_event_sequence,
        B.insights_all_selections,
        B.cohort_summary_all_selections,
    ],
    ids=lambda f: f.__name__,
)
def test_no_cross_or_nested_loop_joins(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_selection_filters_reach_the_scan(spark, sf001, tmp_path):
    stored = prepare_charge_records(spark, sf001, out=str(tmp_path / "prepared"))
    exact = executed(primary_rows(stored, Selection(DEFAULT_SELECTION)))
    assert f"EqualTo(Statute,{DEFAULT_SELECTION})" in exact
    family = executed(primary_rows(stored, Selection(FAMILY_SELECTION)))
    assert f"StringStartsWith(Statute,{FAMILY_CODE})" in family


def test_reports_read_only_needed_columns(spark, sf001):
    plan = executed(R.officer_activity_report(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "Defendant" not in scan and "ChargeOffenseDescription" not in scan


@pytest.mark.parametrize("job", [R.defendant_timeline_pivot, R.defendant_modal_officer], ids=lambda f: f.__name__)
def test_per_defendant_top_n_is_limited_before_the_shuffle(spark, sf001, job):
    plan = executed(job(spark, sf001))
    limits = [line for line in plan.split("\n") if "WindowGroupLimit" in line]
    assert any("Partial" in line for line in limits) and any("Final" in line for line in limits)
