"""Insight messages derived from the small report frames.

Every input frame carries a ``selection`` column so that one code path
serves a single selection and a batch of selections; windows partition by
selection and run over a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import ALERT_THRESHOLD, FAMILY_CODE, YOUNG_BANDS
from cohortlens.functions.numbers import pct_text, percent
from cohortlens.operators.officers import FAMILY_COUNT

TOPIC_CODE_REGEX = "893.13"

INSIGHT_KINDS = ("top_groups", "dominant", "young", "top_officer", "marijuana", "top_code")


def top_race_shares(race: DataFrame) -> DataFrame:
    """Per selection: 'label: n (p%)' for the three largest race groups, joined by ', '."""
    parts = race.filter(F.col("position") <= 3).select(
        "selection",
        "position",
        F.format_string("%s: %d (%s%%)", F.col("label"), F.col("defendants"), pct_text("Percentage")).alias("part"),
    )
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "part"))), lambda x: x["part"]), ", ")
    return parts.groupBy("selection").agg(text.alias("message"), F.count(F.lit(1)).cast("int").alias("groups"))


def dominant_race_alert(race: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per selection: the largest race group when its rounded share is strictly above ``threshold``."""
    top = race.filter((F.col("position") == 1) & (F.col("Percentage") > threshold))
    return top.select(
        "selection",
        "label",
        "Percentage",
        F.format_string(
            "%s defendants represent %s%% of %s charges", F.col("label"), pct_text("Percentage"), F.col("selection")
        ).alias("message"),
    )


def _per_selection(*frames: DataFrame) -> DataFrame:
    """Union of per-selection scalar frames (same columns, nulls where absent), one row per selection."""
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f, allowMissingColumns=True)
    return union


def young_adult_share_alert(age: DataFrame, cohort: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Per selection: defendants in the two young bands over cohort size, when above ``threshold``.

    A person in both bands counts twice, so the share can pass 100. The two
    scalars are combined by a union and one grouped aggregate.
    """
    young = age.filter(F.col("label").isin(list(YOUNG_BANDS))).select("selection", F.col("defendants").alias("young"))
    totals = cohort.select("selection", F.col("total_defendants").alias("total"))
    rows = _per_selection(young, totals).groupBy("selection").agg(
        F.coalesce(F.sum("young"), F.lit(0)).cast("bigint").alias("young_defendants"),
        F.coalesce(F.max("total"), F.lit(0)).cast("bigint").alias("total_defendants"),
    )
    rows = rows.withColumn("share", percent(F.col("young_defendants"), F.col("total_defendants")))
    return rows.filter((F.col("total_defendants") > 0) & (F.col("share") > threshold)).select(
        "selection",
        "young_defendants",
        "share",
        F.format_string("Young adults (18-35) account for %s%% of defendants", pct_text("share")).alias("message"),
    )


def top_officer_insight(top: DataFrame, family_code: str = FAMILY_CODE) -> DataFrame:
    """The officer at position 1 of the top-officers ranking, if any."""
    first = top.filter(F.col("position") == 1)
    return first.select(
        "Lead_Officer",
        "Total_Charges",
        F.col(FAMILY_COUNT),
        F.format_string(
            f"%s with %d total charges (%d are {family_code} charges)",
            F.col("Lead_Officer"),
            F.col("Total_Charges"),
            F.col(FAMILY_COUNT),
        ).alias("message"),
    )


def marijuana_overlap_insight(related: DataFrame, cohort: DataFrame, regex: str = TOPIC_CODE_REGEX) -> DataFrame:
    """Per selection: defendants summed over secondary codes matching ``regex`` and their share of the cohort.

    The pattern is an unanchored regular expression ('893-13' and '893.135'
    match), and a person with two matching codes counts twice.
    """
    hits = related.filter(F.col("Statute").rlike(regex)).select(
        "selection", F.col("Unique_Defendants").alias("m"), F.lit(1).alias("codes")
    )
    totals = cohort.select("selection", F.col("total_defendants").alias("total"))
    rows = _per_selection(hits, totals).groupBy("selection").agg(
        F.sum("m").cast("bigint").alias("defendants"),
        F.sum("codes").alias("codes"),
        F.max("total").alias("total_defendants"),
    )
    rows = rows.filter(F.col("codes") > 0).withColumn("share", percent(F.col("defendants"), F.col("total_defendants")))
    return rows.select(
        "selection",
        "defendants",
        "share",
        F.format_string(
            "%d defendants (%s%%) have marijuana charges (893.13) along with %s",
            F.col("defendants"),
            pct_text("share"),
            F.col("selection"),
        ).alias("message"),
    )


def top3_related_codes_insight(related: DataFrame) -> DataFrame:
    """Per selection: the three codes with most defendants, only when at least three exist."""
    w = Window.partitionBy("selection").orderBy(F.col("Unique_Defendants").desc(), F.col("Statute").asc())
    ranked = related.withColumn("position", F.row_number().over(w)).withColumn(
        "codes", F.count(F.lit(1)).over(Window.partitionBy("selection"))
    )
    return ranked.filter((F.col("position") <= 3) & (F.col("codes") >= 3)).select(
        "selection",
        "position",
        "Statute",
        F.format_string(
            "%s (%s) - %d defendants", F.col("Display_Description"), F.col("Statute"), F.col("Unique_Defendants")
        ).alias("message"),
    )


def insight_feed(
    selections: DataFrame,
    race: DataFrame,
    age: DataFrame,
    cohort: DataFrame,
    related: DataFrame,
    top_officer: DataFrame,
) -> DataFrame:
    """All insights per selection, in fixed kind order, numbered 1.. without gaps.

    ``selections`` lists the selections to report (one ``selection``
    column). ``top_officer`` is the one-row (or empty) output of
    ``top_officer_insight``: its message is spread to every selection by a
    window over the small union of selection rows and that row.
    """
    officer = _per_selection(
        selections.select("selection"), top_officer.select(F.col("message").alias("officer_message"))
    ).select("selection", F.max("officer_message").over(Window.partitionBy()).alias("message"))
    officer_rows = officer.filter(F.col("selection").isNotNull() & F.col("message").isNotNull()).select(
        "selection", F.lit(4).alias("kind_order"), F.lit(0).alias("sub"), F.lit("top_officer").alias("kind"), "message"
    )

    def tag(df: DataFrame, order: int, kind: str, sub=F.lit(0)) -> DataFrame:
        return df.select("selection", F.lit(order).alias("kind_order"), sub.alias("sub"), F.lit(kind).alias("kind"), "message")

    rows = (
        tag(top_race_shares(race), 1, "top_groups")
        .unionByName(tag(dominant_race_alert(race), 2, "dominant"))
        .unionByName(tag(young_adult_share_alert(age, cohort), 3, "young"))
        .unionByName(officer_rows)
        .unionByName(tag(marijuana_overlap_insight(related, cohort), 5, "marijuana"))
        .unionByName(tag(top3_related_codes_insight(related), 6, "top_code", F.col("position")))
    )
    w = Window.partitionBy("selection").orderBy("kind_order", "sub")
    return rows.select("selection", F.row_number().over(w).alias("position"), "kind", "message")
