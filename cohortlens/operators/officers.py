"""Officer activity: family charges against all other charges, per filing officer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import TOP_OFFICERS

FAMILY_COUNT = "790_07_Charges"


def officer_activity(prepared: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per officer (within ``keys``, e.g. agency) with at least one family row.

    Total_Charges counts rows with a code, 790_07_Charges the family rows,
    Other_Charges the difference. Keeping only officers with a family row is
    a filter on the aggregate, so no join with the family rows is needed:
    one shuffle, combined map-side, even for a huge 'Unknown Officer'.
    """
    grouped = prepared.groupBy(*keys, "Lead_Officer").agg(
        F.count("Statute").alias("Total_Charges"),
        F.count_if(F.col("Is_790_07_Any")).alias(FAMILY_COUNT),
    )
    return grouped.filter(F.col(FAMILY_COUNT) > 0).select(
        *keys,
        "Lead_Officer",
        "Total_Charges",
        F.col(FAMILY_COUNT),
        (F.col("Total_Charges") - F.col(FAMILY_COUNT)).alias("Other_Charges"),
    )


def top_officers(activity: DataFrame, k: int = TOP_OFFICERS) -> DataFrame:
    """The ``k`` officers with most charges overall (not most family charges), ties by name."""
    order = [F.col("Total_Charges").desc(), F.col("Lead_Officer").asc()]
    top = activity.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "Lead_Officer",
        "Total_Charges",
        F.col(FAMILY_COUNT),
        "Other_Charges",
    )


def family_officer_rows(prepared: DataFrame) -> DataFrame:
    """Every row filed by an officer with at least one family row, across all defendants.

    A left-semi join against the distinct family officers; adaptive
    execution picks broadcast or sort-merge and splits a skewed officer.
    """
    officers = prepared.filter(F.col("Is_790_07_Any")).select("Lead_Officer").distinct()
    return prepared.join(officers, "Lead_Officer", "left_semi").select(
        "row_id", "Lead_Officer", "Defendant_ID", "Statute", "Is_790_07_Any"
    )


def family_charges_by_year(prepared: DataFrame) -> DataFrame:
    """Per offence year: family charges, distinct defendants and distinct officers filing them.

    Rows without an offence date are left out. The three counts come from
    separate grouped aggregates combined by a union and one aggregate.
    """
    rows = prepared.filter(F.col("Is_790_07_Any") & F.col("OffenseDate").isNotNull()).select(
        F.year("OffenseDate").alias("year"), "Defendant_ID", "Lead_Officer"
    )
    charges = rows.groupBy("year").agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("charges"))
    people = (
        rows.groupBy("year", "Defendant_ID").agg(F.lit(1).alias("one"))
        .groupBy("year").agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("defendants"))
    )
    officers = (
        rows.groupBy("year", "Lead_Officer").agg(F.lit(1).alias("one"))
        .groupBy("year").agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("officers"))
    )
    both = charges.unionByName(people).unionByName(officers)
    return both.groupBy("year").agg(
        *[F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k) for k in ("charges", "defendants", "officers")]
    )


def officer_agency_mix(prepared: DataFrame) -> DataFrame:
    """For officers with a family charge: rows filed under each agency and that agency's share.

    Columns: Lead_Officer, Lead_Agency, charges, share (of the officer's rows,
    percent rounded half-to-even to one decimal). Per-officer totals come
    from a window over the officer's (agency) rows - one row per agency.
    """
    from cohortlens.functions.numbers import percent

    per_agency = prepared.groupBy("Lead_Officer", "Lead_Agency").agg(
        F.count(F.lit(1)).alias("charges"), F.count_if(F.col("Is_790_07_Any")).alias("family")
    )
    officer = Window.partitionBy("Lead_Officer")
    with_totals = per_agency.withColumn("officer_rows", F.sum("charges").over(officer)).withColumn(
        "officer_family", F.sum("family").over(officer)
    )
    return with_totals.filter(F.col("officer_family") > 0).select(
        "Lead_Officer", "Lead_Agency", "charges", percent(F.col("charges"), F.col("officer_rows")).alias("share")
    )


def agency_family_rates(prepared: DataFrame) -> DataFrame:
    """Per agency and offence year: charges, family charges and the family share (percent).

    Rows without an offence date are left out. One grouped aggregate,
    combined map-side.
    """
    from cohortlens.functions.numbers import percent

    dated = prepared.filter(F.col("OffenseDate").isNotNull())
    counts = dated.groupBy("Lead_Agency", F.year("OffenseDate").alias("year")).agg(
        F.count(F.lit(1)).alias("charges"), F.count_if(F.col("Is_790_07_Any")).alias("family_charges")
    )
    return counts.withColumn("family_share", percent(F.col("family_charges"), F.col("charges")))
