"""Batch reports equal the single-selection reports run one selection at a time."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import batch as OB
from cohortlens.operators import demographics as demo
from cohortlens.operators import related as rel
from cohortlens.operators.selection import Selection, cohort_size
from cohortlens.plans import batch as B
from cohortlens.plans import reports as R
from frames import rows


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    df = R.load_prepared(spark, sf0001).cache()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def selections(spark, prepared):
    from cohortlens.operators.selectors import statute_selector_values

    return [r.value for r in statute_selector_values(prepared).orderBy("position").collect()]


def test_related_all_matches_each_selection(spark, prepared, selections, tmp_path):
    got = B.related_all_of(prepared).toPandas()
    for s in selections:
        one = rel.related_charges(prepared, Selection(s)).toPandas()
        n = cohort_size(prepared, Selection(s)).collect()[0].total_defendants
        part = got[got.selection == s]
        assert rows(part, ["Statute", "Unique_Defendants"]) == rows(one, ["Statute", "Unique_Defendants"]), s
        assert set(part.total_defendants) <= {n}, s


def test_demographics_all_matches_each_selection(prepared, selections):
    got = OB.demographics_all(prepared).toPandas()
    for s in selections:
        one = demo.cohort_demographics(prepared, Selection(s)).toPandas()
        part = got[got.selection == s]
        cols = ["dimension", "label", "defendants"]
        assert rows(part, cols) == rows(one, cols), s


def test_insights_all_matches_each_selection(prepared, selections):
    got = B.insights_all_of(prepared).toPandas()
    for s in selections:
        one = R.dashboard_insights_of(prepared, Selection(s)).toPandas()
        part = got[got.selection == s]
        cols = ["position", "kind", "message"]
        assert rows(part, cols) == rows(one, cols), s


def test_cohort_summary_all_matches_each_selection(prepared, selections):
    got = B.cohort_summary_all_of(prepared).toPandas()
    assert len(got) == len(selections)
    for s in selections:
        one = R.cohort_summary_of(prepared, Selection(s)).toPandas()
        part = got[got.selection_label == s]
        cols = ["selection_label", "total_defendants", "related_codes", "agency_label"]
        assert rows(part, cols) == rows(one, cols), s


def test_related_by_agency_matches_each_agency(spark, prepared):
    from cohortlens.constants import FAMILY_SELECTION

    got = OB.family_related_by_key(prepared, "Lead_Agency").toPandas()
    agencies = [r.Lead_Agency for r in prepared.select("Lead_Agency").distinct().collect()]
    for a in agencies:
        one = rel.related_charges(prepared, Selection(FAMILY_SELECTION, a)).toPandas()
        part = got[got.Lead_Agency == a]
        assert rows(part, ["Statute", "Unique_Defendants"]) == rows(one, ["Statute", "Unique_Defendants"]), a


def test_related_all_written_partitioned(spark, sf0001, tmp_path):
    out = str(tmp_path / "related_all")
    df = B.related_charges_all_selections(spark, sf0001, out=out)
    assert df.columns == ["selection", "Statute", "Unique_Defendants", "total_defendants"]
    versions = [p for p in tmp_path.joinpath("related_all").iterdir() if p.name.startswith("version=")]
    assert len(versions) == 1
    assert any(p.name.startswith("selection=") for p in versions[0].iterdir())
    first = df.count()
    again = B.related_charges_all_selections(spark, sf0001, out=out)
    assert again.count() == first == df.count()
    # The rerun added a version and removed nothing.
    assert len([p for p in tmp_path.joinpath("related_all").iterdir() if p.name.startswith("version=")]) == 2


def test_approx_counts_within_bounds(spark, prepared):
    from cohortlens.operators import approx

    s = Selection()
    exact = {r.Statute: r.Unique_Defendants for r in rel.related_charges(prepared, s).collect()}
    est = {r.Statute: r.defendants_est for r in approx.approx_related_counts(prepared, s).collect()}
    assert set(exact) == set(est)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.1 * n
        if n <= 100:
            assert est[k] == n
    n = cohort_size(prepared, s).collect()[0].total_defendants
    e = approx.approx_cohort_size(prepared, s).collect()[0].defendants_est
    assert abs(e - n) <= 0.05 * n
    empty = approx.approx_cohort_size(prepared.filter(F.lit(False)), s).collect()[0].defendants_est
    assert empty == 0


def test_approx_demographics_same_keys(prepared):
    from cohortlens.operators import approx

    exact = OB.demographics_all(prepared).toPandas()
    est = approx.approx_demographics_all(prepared).toPandas()
    key = ["selection", "dimension", "label"]
    assert rows(exact, key) == rows(est, key)
    merged = exact.merge(est, on=key)
    assert ((merged.defendants_est - merged.defendants).abs() <= 0.1 * merged.defendants).all()


def test_approx_quantiles_rank_bound(prepared):
    import math

    from cohortlens.operators import approx
    from cohortlens.operators.batch import primary_rows_all

    est = approx.approx_age_quantiles_all(prepared).toPandas()
    values = primary_rows_all(prepared).filter(F.col("Age_At_Offense").isNotNull()).select("selection", "Age_At_Offense").toPandas()
    for r in est.itertuples():
        v = sorted(values[values.selection == r.selection].Age_At_Offense)
        assert r.n == len(v)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = max(1, math.ceil(q * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))
