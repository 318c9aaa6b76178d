"""Display forms of descriptions, per distinct text and per statute code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import clean_display
from cohortlens.operators.related import attach_first_descriptions, display_description


def normalized_descriptions(prepared: DataFrame) -> DataFrame:
    """One row per distinct charge description: ChargeOffenseDescription, display, rows.

    The text is cleaned once per distinct value, after the aggregate.
    """
    counts = prepared.groupBy("ChargeOffenseDescription").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "ChargeOffenseDescription", clean_display(F.col("ChargeOffenseDescription")).alias("display"), "rows"
    )


def statute_descriptions(prepared: DataFrame) -> DataFrame:
    """Per non-null code: descriptions of its first row in file order, display description, rows, defendants.

    Distinct defendants are counted in two grouped steps (code+defendant,
    then code) so a code shared by many defendants is spread over tasks.
    """
    per_pair = (
        prepared.filter(F.col("Statute").isNotNull())
        .groupBy("Statute", "Defendant_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id"))
    )
    per_code = per_pair.groupBy("Statute").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("defendants"), F.min("first_row_id").alias("first_row_id")
    )
    with_text = attach_first_descriptions(per_code, prepared)
    return with_text.select(
        "Statute",
        "ChargeOffenseDescription",
        "Statute_Description",
        display_description("ChargeOffenseDescription", "Statute_Description").alias("Display_Description"),
        F.col("rows").cast("bigint"),
        "defendants",
    )
