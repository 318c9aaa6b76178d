"""Ages and other decimals are read from plain decimal text only."""

from cohortlens.functions.numbers import decimal_value


def test_only_decimals_are_numbers(spark):
    texts = ["23", "23.0", " 7 ", "-1", "1e2", "23d", "23f", "0x1p3", "NAN", "Infinity", "UNK", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(decimal_value("t").alias("v")).collect()] == [23.0, 23.0, 7.0, -1.0, 100.0] + [None] * 8
