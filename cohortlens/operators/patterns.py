"""Combinations and orders of charge codes that many defendants share.

Both are mined by Spark ML's distributed pattern growth, which follows only
patterns that stay frequent and so needs no limit on their length. Its
thresholds are shares of all people; they are set half a person below the
wanted count, so that rounding never moves the limit.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_LIMIT = 2**31 - 1


def people_needed(people: int, share: str, at_least: int = 1) -> int:
    """The least count that is ``share`` (a decimal, as text) of all people or more."""
    return max(at_least, math.ceil(Fraction(share) * people))


def frequent_code_sets(prepared: DataFrame, share: str = "0.01") -> DataFrame:
    """Sets of two or more codes that at least ``share`` of all people hold, over their whole history.

    Columns: statutes (in binary order, joined by ' + '), size, defendants,
    lift: how many times more people hold the set than if its codes were held
    independently. People without any code don't count.
    """
    held = prepared.filter(F.col("Statute").isNotNull()).groupBy("Defendant_ID").agg(F.collect_set("Statute").alias("items"))
    held = held.select("items").checkpoint()
    people = held.count()
    if not people:
        return held.selectExpr("'' statutes", "0 size", "0L defendants", "0D lift")
    support = (people_needed(people, share) - 0.5) / people
    found = FPGrowth(itemsCol="items", minSupport=support).fit(held).freqItemsets.checkpoint()
    single = found.filter("size(items) = 1").select(F.col("items")[0].alias("code"), (F.col("freq") / people).alias("share"))
    sets = found.filter("size(items) > 1").select(F.array_sort("items").alias("codes"), F.col("freq").alias("defendants"))
    return (
        sets.withColumn("code", F.explode("codes"))
        .join(single, "code")
        .groupBy("codes", "defendants")
        .agg(F.product("share").alias("by_chance"))
        .select(
            F.array_join("codes", " + ").alias("statutes"),
            F.size("codes").alias("size"),
            "defendants",
            (F.col("defendants") / people / F.col("by_chance")).alias("lift"),
        )
    )


def frequent_code_sequences(prepared: DataFrame, share: str = "0.005", at_least: int = 3) -> DataFrame:
    """Orders of two or more codes, each on a later offence day, that at least ``share`` of all people follow.

    Columns: sequence (codes joined by ' > '), length, defendants, and
    next_share: of those who follow the sequence without its last code, the
    share who went on to that one. People without a coded and dated row don't
    count.
    """
    dated = prepared.filter(F.col("Statute").isNotNull() & F.col("OffenseDate").isNotNull())
    days = dated.groupBy("Defendant_ID", F.to_date("OffenseDate").alias("day")).agg(F.collect_set("Statute").alias("codes"))
    lives = days.groupBy("Defendant_ID").agg(F.array_sort(F.collect_list(F.struct("day", "codes"))).alias("days"))
    lives = lives.select(F.col("days.codes").alias("sequence")).checkpoint()
    people = lives.count()
    if not people:
        return lives.selectExpr("'' sequence", "0 length", "0L defendants", "0D next_share")
    support = (people_needed(people, share, at_least) - 0.5) / people
    miner = PrefixSpan(minSupport=support, maxPatternLength=NO_LIMIT)
    # Codes of one day are no order, so only steps of one code each count.
    found = miner.findFrequentSequentialPatterns(lives).filter(F.forall("sequence", lambda step: F.size(step) == 1))
    found = found.select(F.flatten("sequence").alias("codes"), F.col("freq").alias("defendants")).checkpoint()
    shorter = found.select(F.col("codes").alias("start"), F.col("defendants").alias("started"))
    longer = found.filter("size(codes) > 1").withColumn("start", F.expr("slice(codes, 1, size(codes) - 1)"))
    return longer.join(shorter, "start").select(
        F.array_join("codes", " > ").alias("sequence"),
        F.size("codes").alias("length"),
        "defendants",
        (F.col("defendants") / F.col("started")).alias("next_share"),
    )
