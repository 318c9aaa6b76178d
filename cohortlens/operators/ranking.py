"""Gapless positions over a large ordered set, without a single-task window.

Rows are range-partitioned and sorted by the order; within a partition,
``monotonically_increasing_id`` follows that sorted order, so the row's
index inside its partition is its local rank. A checkpoint fixes those ids
(range bounds come from sampling and would differ on recomputation). The
position is the local rank plus the number of rows in earlier partitions,
from a table with one row per partition - a broadcast whose size is bounded
by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order (end it with a unique key)."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PARTITION_BITS)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
    return out.drop("_pid", "_mid", "_off")
