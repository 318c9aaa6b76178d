"""Precomputed reports for every selectable statute, and approximate variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.constants import ALL_AGENCIES, DEFAULT_SELECTION
from cohortlens.operators import approx
from cohortlens.operators import batch as b
from cohortlens.operators import demographics as demo
from cohortlens.operators import insights as ins
from cohortlens.operators import officers as off
from cohortlens.operators.selection import Selection
from cohortlens.operators.selectors import statute_selector_values
from cohortlens.plans.reports import load_prepared
from cohortlens.plans.tables import table_location, write_table


def related_all_of(prepared: DataFrame) -> DataFrame:
    """``(selection, Statute, Unique_Defendants, total_defendants)`` for every selector value."""
    sizes = b.cohort_sizes_all(prepared, statute_selector_values(prepared))
    related = b.related_totals_all(prepared)
    return related.join(sizes, "selection").select("selection", "Statute", "Unique_Defendants", "total_defendants")


def related_charges_all_selections(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Related-charge counts of every selection, written as one table partitioned by selection."""
    # A selection has at most one row per code, so its rows fit one task and make one file.
    result = related_all_of(load_prepared(spark, source_dir)).repartition("selection")
    path = out or table_location(spark, "related_charges_all_selections")
    return write_table(result, path, partition_by=("selection",))


def related_charges_by_agency(spark: SparkSession, source_dir: str) -> DataFrame:
    result = b.family_related_by_key(load_prepared(spark, source_dir), "Lead_Agency")
    return result.withColumnRenamed("Lead_Agency", "agency")


def demographics_all_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return b.demographics_all(load_prepared(spark, source_dir))


def cohort_summary_all_of(prepared: DataFrame) -> DataFrame:
    selections = statute_selector_values(prepared)
    sizes = b.cohort_sizes_all(prepared, selections)
    codes = b.related_totals_all(prepared).groupBy("selection").agg(F.count(F.lit(1)).alias("related_codes"))
    return sizes.join(codes, "selection", "left").select(
        F.col("selection").alias("selection_label"),
        "total_defendants",
        F.coalesce(F.col("related_codes"), F.lit(0)).cast("bigint").alias("related_codes"),
        F.lit(ALL_AGENCIES).alias("agency_label"),
    )


def cohort_summary_all_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_summary_all_of(load_prepared(spark, source_dir))


def insights_all_of(prepared: DataFrame) -> DataFrame:
    """Insight feed of every selection: label counts, related counts and the top officer are
    computed once each (one pass over the rows apiece) and checkpointed; the feed reads those."""
    from cohortlens.plans.reports import insight_inputs
    from cohortlens.session import checkpoint_root

    checkpoint_root(prepared.sparkSession)
    selections = statute_selector_values(prepared).select(F.col("value").alias("selection")).checkpoint()
    rows = b.primary_rows_all(prepared).select("selection", "Defendant_ID", *[c for _, c in demo.DIMENSIONS])
    counts = demo.label_counts(rows).checkpoint()
    related = b.related_counts_all(prepared).checkpoint()
    race, age, cohort, related = insight_inputs(counts, related)
    top = ins.top_officer_insight(off.top_officers(off.officer_activity(prepared))).checkpoint()
    return ins.insight_feed(selections, race, age, cohort, related, top)


def insights_all_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return insights_all_of(load_prepared(spark, source_dir))


def approx_related_charge_counts(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return approx.approx_related_counts(load_prepared(spark, source_dir), Selection(selection, agency))


def approx_cohort_size(spark, source_dir, selection=DEFAULT_SELECTION, agency=ALL_AGENCIES) -> DataFrame:
    return approx.approx_cohort_size(load_prepared(spark, source_dir), Selection(selection, agency))


def approx_demographics_all_selections(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_demographics_all(load_prepared(spark, source_dir))


def approx_age_quantiles_by_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_age_quantiles_all(load_prepared(spark, source_dir))
