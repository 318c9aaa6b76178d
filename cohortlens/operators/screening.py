"""Keyword screens of family defendants for the timeline report.

A family defendant is excluded when any of their rows mentions a serious
offence keyword, and qualifies when not excluded and any row mentions a
marijuana keyword or carries an 893.13 code. Keywords are substrings of the
upper-cased text, so 'THC' also hits 'HEALTHCARE' and 'TRAFFIC' excludes road
offences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.constants import EXCLUDE_KEYWORDS, TIMELINE_DEFENDANTS, TOPIC_CODE, TOPIC_KEYWORDS
from cohortlens.functions.text import contains_any, screen_text


def exclude_hit(exclude=EXCLUDE_KEYWORDS) -> Column:
    return F.coalesce(contains_any(screen_text("ChargeOffenseDescription", "Statute_Description"), exclude), F.lit(False))


def topic_hit(topic=TOPIC_KEYWORDS) -> Column:
    return F.coalesce(contains_any(screen_text("ChargeOffenseDescription", "Statute_Description"), topic), F.lit(False))


def topic_code(code: str = TOPIC_CODE) -> Column:
    """The code contains the literal text (so 893.135 counts); false for null."""
    return F.coalesce(F.col("Statute").contains(code), F.lit(False))


def keyword_flags(prepared: DataFrame) -> DataFrame:
    """Per row: exclude_hit, topic_hit, topic_code."""
    return prepared.select(
        "row_id",
        exclude_hit().alias("exclude_hit"),
        topic_hit().alias("topic_hit"),
        topic_code().alias("topic_code"),
    )


def defendant_screen(prepared: DataFrame) -> DataFrame:
    """One row per family defendant with the screen outcome.

    Columns: Defendant_ID, first_family_row_id, excluded, first_hit_row_id,
    hit_rows, topical, topic_rows. A single grouped aggregate over all rows,
    combined map-side, replaces a per-defendant scan of their rows.
    """
    ex = exclude_hit()
    topical = topic_hit() | topic_code()
    return (
        prepared.groupBy("Defendant_ID")
        .agg(
            F.min(F.when(F.col("Is_790_07_Any"), F.col("row_id"))).alias("first_family_row_id"),
            F.min(F.when(ex, F.col("row_id"))).alias("first_hit_row_id"),
            F.count_if(ex).alias("hit_rows"),
            F.count_if(topical).alias("topic_rows"),
        )
        .filter(F.col("first_family_row_id").isNotNull())
        .withColumn("excluded", F.col("hit_rows") > 0)
        .withColumn("topical", F.col("topic_rows") > 0)
    )


def excluded_family_defendants(screen: DataFrame) -> DataFrame:
    return screen.filter("excluded").select("Defendant_ID", "first_hit_row_id", "hit_rows")


def topic_family_defendants(screen: DataFrame) -> DataFrame:
    return screen.filter("topical").select("Defendant_ID", "topic_rows")


def qualifying_defendants(screen: DataFrame) -> DataFrame:
    """Family defendants not excluded and with a marijuana match."""
    return screen.filter(~F.col("excluded") & F.col("topical")).select("Defendant_ID", "first_family_row_id")


def first_qualifying_defendants(screen: DataFrame, k: int = TIMELINE_DEFENDANTS) -> DataFrame:
    """The ``k`` qualifiers whose first family row comes first in the file, numbered 1..k."""
    order = [F.col("first_family_row_id").asc(), F.col("Defendant_ID").asc()]
    top = qualifying_defendants(screen).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "Defendant_ID", "first_family_row_id"
    )


def screening_funnel(screen: DataFrame, k: int = TIMELINE_DEFENDANTS) -> DataFrame:
    """Defendants at each stage: family, excluded, not_excluded, qualifying, listed."""
    counts = screen.agg(
        F.count(F.lit(1)).alias("family"),
        F.count_if("excluded").alias("excluded"),
        F.count_if(~F.col("excluded")).alias("not_excluded"),
        F.count_if(~F.col("excluded") & F.col("topical")).alias("qualifying"),
    )
    values = [
        ("family", F.col("family")),
        ("excluded", F.col("excluded")),
        ("not_excluded", F.col("not_excluded")),
        ("qualifying", F.col("qualifying")),
        ("listed", F.least(F.col("qualifying"), F.lit(k).cast("bigint"))),
    ]
    stages = F.array(
        *[
            F.struct(F.lit(i).alias("position"), F.lit(name).alias("stage"), v.alias("defendants"))
            for i, (name, v) in enumerate(values, start=1)
        ]
    )
    return counts.select(F.inline(stages))
