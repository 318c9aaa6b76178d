"""Do race groups get family charges more often than agency, age and gender predict?

People of one agency, age group and gender form a stratum. If race played no
part, each group would have its share of the stratum's family charges; the
sums of these expectations over all strata stand beside what each group got,
with the variance of drawing without replacement (the Mantel-Haenszel test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRATUM = ("Lead_Agency", "Age_Group", "Gender_Display")


def family_disparity(prepared: DataFrame) -> DataFrame:
    """Per race label: units, hits, expected, ratio (hits / expected), z.

    A unit is a defendant in a court case, with the traits of its first row in
    the file; it is a hit if any of its rows is a family charge. Rows without
    a case number are left out. ``ratio`` and ``z`` are null where nothing was
    to be expected or nothing could vary.
    """
    traits = F.min(F.struct("row_id", "Race_Display", *STRATUM)).alias("first")
    units = (
        prepared.filter(F.col("CaseNumber").isNotNull())
        .groupBy("Defendant_ID", "CaseNumber")
        .agg(traits, F.bool_or("Is_790_07_Any").alias("hit"))
        .select("first.*", "hit")
    )
    # From here on there is a row per stratum and race at most.
    cells = units.groupBy("Race_Display", *STRATUM).agg(F.count(F.lit(1)).alias("k"), F.count_if("hit").alias("got"))
    strata = cells.groupBy(*STRATUM).agg(F.sum("k").alias("n"), F.sum("got").alias("h"))
    k, n, h = (F.col(name).cast("double") for name in "knh")
    variance = F.when(n > 1, k * (n - k) * h * (n - h) / (n * n * (n - 1))).otherwise(0.0)
    totals = (
        cells.join(strata, list(STRATUM))
        .groupBy("Race_Display")
        .agg(F.sum("k").alias("units"), F.sum("got").alias("hits"), F.sum(k * h / n).alias("expected"), F.sum(variance).alias("variance"))
    )
    return totals.select(
        "Race_Display",
        "units",
        "hits",
        "expected",
        F.when(F.col("expected") > 0, F.col("hits") / F.col("expected")).alias("ratio"),
        F.when(F.col("variance") > 0, (F.col("hits") - F.col("expected")) / F.sqrt("variance")).alias("z"),
    )
