"""Approximate distinct counts and quantiles with bounded error.

Distinct counts use Theta sketches: a sketch stays exact while it holds
fewer than 2**lg_k distinct hashes, and beyond that its relative standard
error is about 1/sqrt(2**lg_k) (1.6% at lg_k=12, 0.8% at lg_k=14).
Sketches merge map-side, so a count needs no shuffle of (key, defendant)
pairs, and repeated rows never raise an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators import batch
from cohortlens.operators import demographics as demo
from cohortlens.operators.selection import Selection, primary_rows

COUNT_LG_K = 12
SIZE_LG_K = 14
QUANTILE_ACCURACY = 10000


def sketch_count(c: str, lg_k: int) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), lg_k)).cast("double")


def approx_cohort_size(prepared: DataFrame, selection: Selection, lg_k: int = SIZE_LG_K) -> DataFrame:
    """One row: selection, defendants_est (0 for an empty cohort)."""
    est = primary_rows(prepared, selection).agg(sketch_count("Defendant_ID", lg_k).alias("est"))
    return est.select(F.lit(selection.statute).alias("selection"), F.coalesce("est", F.lit(0.0)).alias("defendants_est"))


def approx_related_counts(prepared: DataFrame, selection: Selection, lg_k: int = COUNT_LG_K) -> DataFrame:
    """Per secondary code: estimated distinct cohort defendants; the code set is exact.

    The cohort itself is exact (it decides which rows are secondary); only
    the per-code distinct counts are sketched, in one aggregate.
    """
    scoped = selection.scope(prepared)
    members = scoped.filter(selection.primary_filter()).groupBy("Defendant_ID").agg(F.lit(1).alias("one"))
    secondary = (
        scoped.filter(F.col("Statute").isNotNull() & ~selection.primary())
        .join(members.select("Defendant_ID"), "Defendant_ID", "left_semi")
    )
    return secondary.groupBy("Statute").agg(sketch_count("Defendant_ID", lg_k).alias("defendants_est"))


def approx_demographics_all(prepared: DataFrame, lg_k: int = COUNT_LG_K) -> DataFrame:
    """``(selection, dimension, label, defendants_est)``; the same keys as the exact batch report."""
    rows = demo.label_rows(
        batch.primary_rows_all(prepared).select("selection", "Defendant_ID", *[c for _, c in demo.DIMENSIONS]),
        keys=("selection",),
    )
    return rows.groupBy("selection", "dimension", "label").agg(sketch_count("Defendant_ID", lg_k).alias("defendants_est"))


def approx_age_quantiles_all(prepared: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per selection: n (exact) and q25, q50, q75 of the age on primary rows (one value per row).

    ``percentile_approx`` returns values present in the data with a rank
    error of at most n / accuracy.
    """
    rows = batch.primary_rows_all(prepared).filter(F.col("Age_At_Offense").isNotNull())
    q = F.percentile_approx("Age_At_Offense", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("selection").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("selection", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
