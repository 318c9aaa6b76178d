"""Skew-safe numbering and ranking against single-window references on random made-up rows."""

import datetime
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators import timeline as tl
from cohortlens.operators.ranking import positions


def random_rows(seed, n=400):
    rng = random.Random(seed)
    people = ["HOT"] * 6 + [f"P{i}" for i in range(12)]
    days = [datetime.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = []
    for i in rng.sample(range(10 * n), n):
        when = rng.choice(days + [None, days[0] + datetime.timedelta(hours=9)])
        rows.append((i, rng.choice(people), when))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_event_sequence_matches_window(spark, seed):
    df = spark.createDataFrame(random_rows(seed), "row_id long, Defendant_ID string, OffenseDate timestamp")
    got = {r.row_id: r.seq for r in tl.event_sequence(df).collect()}
    w = Window.partitionBy("Defendant_ID").orderBy(F.col("OffenseDate").asc_nulls_last(), "row_id")
    ref = {r.row_id: r.seq for r in df.select("row_id", F.row_number().over(w).alias("seq")).collect()}
    assert got == ref


@pytest.mark.parametrize("seed", [4, 5])
def test_positions_match_window(spark, seed):
    df = spark.createDataFrame(random_rows(seed), "row_id long, Defendant_ID string, OffenseDate timestamp")
    order = [F.col("OffenseDate").desc_nulls_first(), F.col("row_id").asc()]
    got = {r.row_id: r.position for r in positions(df, order).collect()}
    ref = {r.row_id: r.p for r in df.select("row_id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == ref
