"""Reports kept under a stream of corrections equal a full recount after every stop."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION, FAMILY_CODE
from cohortlens.operators import demographics, officers, related
from cohortlens.operators.selection import Selection
from cohortlens.plans import amendments as A
from cohortlens.streaming.corrected import corrected_reports_stream


def recount(spark, tables):
    prepared = A.current_prepared_of(spark, tables)
    out = {("related_charges_report", r.Statute, "defendants"): r.Unique_Defendants for r in related.related_code_totals(prepared, Selection()).collect()}
    out |= {("cohort_demographics", f"{r.dimension}|{r.label}", "defendants"): r.defendants for r in demographics.cohort_demographics(prepared, Selection()).collect()}
    for r in officers.officer_activity(prepared).collect():
        out["officer_activity_report", r.Lead_Officer, "total"] = r.Total_Charges
        out["officer_activity_report", r.Lead_Officer, "family"] = r[officers.FAMILY_COUNT]
    return out


@pytest.mark.parametrize("rows_in_slice", [1_000_000, 500])
def test_reports_equal_recounts(spark, data_root, tmp_path, rows_in_slice):
    """Corrections arrive newest first and some twice, in several batches and two runs."""
    source, tables, folder = os.path.join(data_root, "sf0.001"), tmp_path / "tables", str(tmp_path / "job")
    os.makedirs(tables)
    os.symlink(os.path.join(source, "charge_records.parquet"), tables / "charge_records.parquet")
    messages = A.load_amendments(spark, source).toPandas().sort_values("amended_at", ascending=False)
    # Most corrections leave the cohort alone, so some more move people in and out of it.
    family = A.raw_charges(spark, source).filter(F.col("Statute").startswith(FAMILY_CODE)).select("row_id").toPandas().row_id
    more = messages.head(60).assign(row_id=family.head(60).values, action=["DELETE", "UPDATE", "UPDATE"] * 20, Statute=[None, "812.1", DEFAULT_SELECTION] * 20)
    feeds = [messages.iloc[:30], messages.iloc[20:], more]
    for i, feed in enumerate(feeds):
        feed = feed.assign(amendment_id=feed.amendment_id + 10_000 * i)
        feed.to_parquet(tables / f"charge_amendments_{i}.parquet", coerce_timestamps="us", index=False)
        if i > 0:
            got = {(r.report, r.item, r.measure): r.value for r in corrected_reports_stream(spark, str(tables), folder, files_per_batch=1, rows_in_slice=rows_in_slice).reports().collect()}
            everything = tmp_path / f"all{i}"
            os.makedirs(everything)
            os.symlink(os.path.join(source, "charge_records.parquet"), everything / "charge_records.parquet")
            os.makedirs(everything / "charge_amendments.parquet")
            for j in range(i + 1):
                os.link(tables / f"charge_amendments_{j}.parquet", everything / "charge_amendments.parquet" / f"{j}.parquet")
            assert got == recount(spark, str(everything))
