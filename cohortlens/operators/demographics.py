"""Demographic breakdowns of a cohort: distinct defendants per label of its primary rows.

A person whose primary rows carry several labels counts once under each,
so a dimension's counts can add up to more than the cohort size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import AGE_ORDER
from cohortlens.functions.numbers import percent
from cohortlens.operators.selection import Selection, primary_rows

DIMENSIONS = (("race", "Race_Display"), ("gender", "Gender_Display"), ("age", "Age_Group"))


def label_rows(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per input row and dimension: ``keys..., Defendant_ID, dimension, label``."""
    tagged = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("label")) for d, c in DIMENSIONS])
    ).alias("t")
    return rows.select(*keys, "Defendant_ID", tagged).select(*keys, "Defendant_ID", "t.dimension", "t.label")


def label_counts(rows: DataFrame, keys: tuple[str, ...] = ("selection",)) -> DataFrame:
    """Distinct defendants per ``keys``, dimension and label, plus the cohort size as dimension 'cohort'.

    One pass: every primary row is tagged with its three labels and the
    cohort marker, then counted as in ``distinct_count``. Columns: keys...,
    dimension, label, defendants.
    """
    dims = list(DIMENSIONS) + [("cohort", None)]
    tagged = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), (F.col(c) if c else F.lit("*")).alias("label"))
                for d, c in dims
            ]
        )
    ).alias("t")
    labelled = rows.select(*keys, "Defendant_ID", tagged).select(*keys, "Defendant_ID", "t.dimension", "t.label")
    return distinct_count(labelled, [*keys, "dimension", "label"])


def distinct_count(rows: DataFrame, keys: list[str], entity: str = "Defendant_ID", name: str = "defendants") -> DataFrame:
    """Distinct ``entity`` per ``keys`` as two grouped aggregates.

    Grouping first on keys+entity spreads a large label over many tasks;
    the second aggregate then only counts. ``count(DISTINCT)`` would shuffle
    on the keys alone and pile every defendant of a big label into one task.
    """
    return rows.groupBy(*keys, entity).agg(F.lit(1).alias("one")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(name)
    )


def cohort_demographics(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Columns: dimension ('race', 'gender', 'age'), label, defendants."""
    rows = label_rows(primary_rows(prepared, selection).select("Defendant_ID", *[c for _, c in DIMENSIONS]))
    return distinct_count(rows, ["dimension", "label"]).select("dimension", "label", "defendants")


def cohort_age_race_counts(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Distinct defendants per observed (Age_Group, Race_Tier_1) pair; null race codes left out."""
    rows = primary_rows(prepared, selection).filter(F.col("Race_Tier_1").isNotNull())
    return distinct_count(rows, ["Age_Group", "Race_Tier_1"]).select("Age_Group", "Race_Tier_1", "defendants")


def _ranked(demographics: DataFrame, dimension: str, keys: tuple[str, ...]) -> DataFrame:
    rows = demographics.filter(F.col("dimension") == dimension)
    order = Window.partitionBy(*keys).orderBy(F.col("defendants").desc(), F.col("label").asc())
    return rows.withColumn("position", F.row_number().over(order))


def race_breakdown(demographics: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Race rows ranked by defendants (ties by label) with their share of all race counts.

    The share divides by the sum over labels, not by the cohort size.
    Windows run per ``keys`` group (e.g. per selection) over at most a
    handful of labels.
    """
    ranked = _ranked(demographics, "race", keys)
    total = F.sum("defendants").over(Window.partitionBy(*keys))
    return ranked.select(*keys, "position", "label", "defendants", percent(F.col("defendants"), total).alias("Percentage"))


def gender_breakdown(demographics: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gender rows ranked by defendants, ties by label."""
    return _ranked(demographics, "gender", keys).select(*keys, "position", "label", "defendants")


def age_breakdown(demographics: DataFrame, keys: tuple[str, ...] = (), order=AGE_ORDER) -> DataFrame:
    """Age rows in fixed band order, numbered over the bands present."""
    rows = demographics.filter(F.col("dimension") == "age")
    band_pos = F.array_position(F.array(*[F.lit(b) for b in order]), F.col("label"))
    w = Window.partitionBy(*keys).orderBy(band_pos, F.col("label"))
    return rows.select(*keys, F.row_number().over(w).alias("position"), "label", "defendants")
