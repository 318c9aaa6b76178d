"""Reports for every selectable statute at once, in one pass over the rows.

Instead of one job per selection, each row is tagged with the selections it
is primary for (its own chapter-790 code, plus the family label when it is a
family code) and every report groups by ``selection``. Work grows with the
rows, not with rows times selections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import FAMILY_SELECTION
from cohortlens.operators import demographics as demo
from cohortlens.operators.prepare import family_flag
from cohortlens.operators.related import attach_first_descriptions, display_description


def row_selections(family_label: str = FAMILY_SELECTION) -> Column:
    """The selections a prepared row is primary for, as an array (empty for non-790 rows)."""
    return F.filter(
        F.array(
            F.when(F.col("Is_790_Charge"), F.col("Statute")),
            F.when(F.col("Is_790_07_Any"), F.lit(family_label)),
        ),
        lambda x: x.isNotNull(),
    )


def primary_rows_all(prepared: DataFrame, family_label: str = FAMILY_SELECTION) -> DataFrame:
    """Prepared rows of chapter-790 codes, one per (row, selection), with a ``selection`` column."""
    return prepared.filter(F.col("Is_790_Charge")).withColumn(
        "selection", F.explode(row_selections(family_label))
    )


def is_primary_for(selection: Column, statute: Column, family_label: str = FAMILY_SELECTION) -> Column:
    """Whether ``statute`` counts as primary for ``selection``."""
    return F.when(selection == F.lit(family_label), family_flag(statute)).otherwise(
        F.coalesce(statute == selection, F.lit(False))
    )


def cohort_sizes_all(prepared: DataFrame, selections: DataFrame) -> DataFrame:
    """``(selection, total_defendants)`` for every selector value; 0 for an empty cohort."""
    rows = primary_rows_all(prepared)
    sizes = demo.distinct_count(rows, ["selection"], name="total_defendants")
    return (
        selections.select(F.col("value").alias("selection"))
        .join(sizes, "selection", "left")
        .select("selection", F.coalesce(F.col("total_defendants"), F.lit(0)).cast("bigint").alias("total_defendants"))
    )


def related_counts_all(prepared: DataFrame, family_label: str = FAMILY_SELECTION) -> DataFrame:
    """``(selection, Statute, Unique_Defendants, ChargeOffenseDescription, Statute_Description, Display_Description)``.

    See ``related_totals_all`` for the counting; descriptions of each code's
    first secondary row are fetched for those rows only.
    """
    counts = related_totals_all(prepared, family_label)
    return attach_first_descriptions(counts, prepared).select(
        "selection",
        "Statute",
        "Unique_Defendants",
        "ChargeOffenseDescription",
        "Statute_Description",
        display_description("ChargeOffenseDescription", "Statute_Description").alias("Display_Description"),
    )


def related_totals_all(prepared: DataFrame, family_label: str = FAMILY_SELECTION) -> DataFrame:
    """``(selection, Statute, Unique_Defendants, first_row_id)`` for every selection.

    Distinct (defendant, code) pairs are formed once (combined map-side).
    Each defendant's memberships - one per 790 code they hold, plus the
    family - are joined to their pairs on the defendant key. Both sides hold
    at most one row per code of that defendant, so even the placeholder
    identity produces a bounded, small product.
    """
    pairs = (
        prepared.filter(F.col("Statute").isNotNull())
        .groupBy("Defendant_ID", "Statute")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    memberships = (
        pairs.filter(F.col("Statute").startswith("790") | family_flag(F.col("Statute")))
        .select(
            "Defendant_ID",
            F.explode(
                F.filter(
                    F.array(
                        F.when(F.col("Statute").startswith("790"), F.col("Statute")),
                        F.when(family_flag(F.col("Statute")), F.lit(family_label)),
                    ),
                    lambda x: x.isNotNull(),
                )
            ).alias("selection"),
        )
        .distinct()
    )
    secondary = memberships.join(pairs, "Defendant_ID").filter(
        ~is_primary_for(F.col("selection"), F.col("Statute"), family_label)
    )
    return secondary.groupBy("selection", "Statute").agg(
        F.count(F.lit(1)).alias("Unique_Defendants"), F.min("first_row_id").alias("first_row_id")
    )


def demographics_all(prepared: DataFrame) -> DataFrame:
    """``(selection, dimension, label, defendants)`` for every selection with a non-empty cohort."""
    rows = demo.label_rows(
        primary_rows_all(prepared).select("selection", "Defendant_ID", *[c for _, c in demo.DIMENSIONS]),
        keys=("selection",),
    )
    return demo.distinct_count(rows, ["selection", "dimension", "label"]).select(
        "selection", "dimension", "label", "defendants"
    )


def family_related_by_key(prepared: DataFrame, key: str = "Lead_Agency") -> DataFrame:
    """Family selection run separately inside each value of ``key`` (e.g. each agency).

    Columns: key, Statute, Unique_Defendants, total_defendants. Cohort and
    secondary rows both come from that key's rows only.
    """
    pairs = (
        prepared.filter(F.col("Statute").isNotNull())
        .groupBy(key, "Defendant_ID", "Statute")
        .agg(F.lit(1).alias("one"))
        .withColumn("is_primary", family_flag(F.col("Statute")))
    )
    member = F.max(F.col("is_primary").cast("int")).over(Window.partitionBy(key, "Defendant_ID"))
    flagged = pairs.withColumn("member", member).filter(F.col("member") == 1)
    counts = flagged.filter(~F.col("is_primary")).groupBy(key, "Statute").agg(
        F.count(F.lit(1)).alias("Unique_Defendants")
    )
    sizes = demo.distinct_count(
        prepared.filter(F.col("Is_790_07_Any")), [key], name="total_defendants"
    )
    return counts.join(sizes, key).select(key, "Statute", "Unique_Defendants", "total_defendants")
