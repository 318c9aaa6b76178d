"""The dashboard refresh writes every table with its report's row count, and writes nothing on bad input."""

import os

import pytest

from cohortlens.operators.selection import Selection
from cohortlens.plans import refresh
from cohortlens.plans import reports as R
from cohortlens.plans.tables import read_table
from cohortlens.sources.extract import MissingColumnError


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_refresh_counts_match_reports(spark, small, tmp_path):
    out = str(tmp_path / "dash")
    counts = {r.report: r.rows for r in refresh.dashboard_default_refresh(spark, small, out_root=out).collect()}
    prepared = R.load_prepared(spark, small)
    expected = {name: df.count() for name, df in refresh.dashboard_reports(prepared, Selection()).items()}
    expected["prepare_charge_records"] = prepared.count()
    assert counts == expected
    for name in counts:
        assert read_table(spark, os.path.join(out, "cohortlens", name)).count() == counts[name]
    again = {r.report: r.rows for r in refresh.dashboard_default_refresh(spark, small, out_root=out).collect()}
    assert again == counts


def test_refresh_fails_before_writing_on_missing_column(spark, tmp_path):
    source = tmp_path / "bad"
    source.mkdir()
    spark.createDataFrame([(1, "A", "B")], "row_id bigint, Defendant string, DOB string").write.parquet(
        str(source / "charge_records.parquet")
    )
    out = tmp_path / "dash"
    with pytest.raises(MissingColumnError):
        refresh.dashboard_default_refresh(spark, str(source), out_root=str(out))
    assert not out.exists()


def test_related_codes_are_counted_once_for_all_reports(spark, small, monkeypatch):
    calls = []
    count = refresh.rel.related_code_totals
    monkeypatch.setattr(refresh.rel, "related_code_totals", lambda *args: calls.append(args) or count(*args))
    prepared = R.load_prepared(spark, small)
    reports = refresh.dashboard_reports(prepared, Selection())
    assert len(calls) == 1
    for name, alone in (("dashboard_insights", R.dashboard_insights_of), ("cohort_summary", R.cohort_summary_of)):
        assert sorted(reports[name].collect()) == sorted(alone(prepared, Selection()).collect())
