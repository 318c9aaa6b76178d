"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def ranked(df: DataFrame, group: list[str], key: list[Column], name: str) -> DataFrame:
    """Add ``name``: ranks 0, 1, 2, ... without gaps within each group, in no set order.

    A group is dealt over buckets of about 100,000 rows by a hash of ``key``.
    Rows are numbered inside their bucket, and the buckets before it are
    added from a table with a row per bucket, so no task holds a large group;
    the rows are dealt anew for it, as the window alone would leave groups whole.
    ``df`` is read three times and should be a stored table.
    """
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.ceil(F.col("_rows") / ROWS_PER_BUCKET)
    dealt = df.join(sizes, group).withColumn("_bucket", F.pmod(F.xxhash64(*key), buckets)).drop("_rows").repartition(*group, "_bucket")
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    units = dealt.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    units = units.select(*group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*key))
    return dealt.withColumn(name, inside).join(units, [*group, "_bucket"]).withColumn(name, F.col("_before") + F.col(name) - 1).drop("_bucket", "_before")
