"""Values offered by the dashboard selectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import ALL_AGENCIES, PINNED_SELECTIONS


def _literal_rows(df: DataFrame, values) -> DataFrame:
    return df.sparkSession.createDataFrame(
        [(i, v) for i, v in enumerate(values, start=1)], "position int, value string"
    )


def statute_selector_values(prepared: DataFrame, pinned=PINNED_SELECTIONS) -> DataFrame:
    """The pinned family choices at positions 1.., then every other distinct chapter-790 code in binary order.

    The ranking window runs on one task over the distinct codes, a set
    bounded by the code vocabulary, not by the row count.
    """
    codes = (
        prepared.filter(F.col("Is_790_Charge"))
        .select(F.col("Statute").alias("value"))
        .distinct()
        .filter(~F.col("value").isin(list(pinned)))
    )
    ranked = codes.select((F.row_number().over(Window.orderBy("value")) + len(pinned)).alias("position"), "value")
    return _literal_rows(prepared, pinned).unionByName(ranked)


def agency_selector_values(prepared: DataFrame, all_label: str = ALL_AGENCIES) -> DataFrame:
    """'All Agencies' first, then every distinct prepared agency in binary order."""
    agencies = prepared.select(F.col("Lead_Agency").alias("value")).distinct()
    ranked = agencies.select((F.row_number().over(Window.orderBy("value")) + 1).alias("position"), "value")
    return _literal_rows(prepared, [all_label]).unionByName(ranked)
