"""Distributed positions equal a global ranking."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortlens.operators.ranking import positions


def test_positions_match_global_row_number(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id").alias("tie")
    )
    order = [F.col("k").desc(), F.col("tie").asc()]
    got = {r.tie: r.position for r in positions(df, order).collect()}
    ref = {r.tie: r.p for r in df.select("tie", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == ref


def test_positions_of_empty_and_tiny_inputs(spark):
    empty = spark.createDataFrame([], "k long")
    assert positions(empty, [F.col("k")]).count() == 0
    one = spark.createDataFrame([(5,)], "k long")
    assert [r.position for r in positions(one, [F.col("k")]).collect()] == [1]
