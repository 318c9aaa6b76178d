"""Even shards by a minimax contiguous partition.

Equal texts belong together, so the unit that is placed is a cell: all texts
whose hash leaves the same remainder. There are 400 cells for each shard, and
16,384 at least, so a typical cell is a quarter of a percent of a shard. The
cells' sizes in bytes, in order, are all that a plan needs, and their number
never grows with the data. The capacity is the smallest for whole cells.
The smallest capacity at which the row of cells can be cut into the wanted
number of shards is found by binary search; a greedy pass over the row checks
each capacity. Under that capacity the cuts are then placed where they leave
the shards most even.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.numbering import ranked
from cohortlens.session import checkpoint_root

SHARDS = 40
LEAST_CELLS = 1 << 14
CELLS_PER_SHARD = 400
ROW_OVERHEAD_BYTES = 16


def _reach(ends: list[int], start: int, capacity: int) -> int:
    """How many units end up before the cut, if a shard starts after ``start`` units."""
    return bisect_right(ends, (ends[start - 1] if start else 0) + capacity, start)


def fits(ends: list[int], shards: int, capacity: int) -> bool:
    """Whether greedy filling puts units with these running totals into ``shards`` shards of this capacity."""
    start = 0
    for _ in range(shards):
        start = _reach(ends, start, capacity)
        if start == len(ends):
            return True
    return False


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity that fits, by binary search."""
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    return low


def cut_evenly(ends: list[int], shards: int) -> list[int]:
    """Where shards begin: for each, the running total before it. No shard exceeds the smallest capacity."""
    if not ends:
        return []
    capacity = smallest_capacity(ends, shards)
    # The earliest start from which what follows still fits into 0, 1, 2, ... shards.
    earliest = [len(ends)]
    for _ in range(shards):
        after = ends[earliest[-1] - 1] if earliest[-1] else 0
        earliest.append(bisect_left(ends, after - capacity, 0, earliest[-1]) + 1 if after > capacity else 0)
    starts, start = [], 0
    for left in range(shards, 0, -1):
        if start == len(ends):
            break
        before = ends[start - 1] if start else 0
        starts.append(before)
        target = before + (ends[-1] - before) / left
        cut = bisect_left(ends, target, start)  # this unit crosses the target: take it if that is nearer
        if cut < len(ends) and ends[cut] - target <= target - (ends[cut - 1] if cut else 0):
            cut += 1
        start = min(max(cut, earliest[left - 1], start + 1), _reach(ends, start, capacity))
    return starts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes; equal texts share a shard.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row
    for each row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each
    shard). Null texts count as empty. If copies of one text make up more
    than a fair share, they fill a shard of their own, which no division that
    keeps them together can avoid. With few rows, some shards stay empty.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(max(LEAST_CELLS, CELLS_PER_SHARD * shards))).cast("int").alias("cell"),
    ).checkpoint()

    # Cells above a fair share come first, so that they do not split the row of the others.
    cells = rows.groupBy("cell").agg(F.sum("size").alias("bytes")).checkpoint()
    fair = cells.agg(F.sum("bytes") / shards).first()[0] or 0.0
    order = Window.orderBy((F.col("bytes") <= fair), "cell").rowsBetween(Window.unboundedPreceding, 0)
    placed = cells.withColumn("end", F.sum("bytes").over(order))
    ends = sorted(row.end for row in placed.select("end").collect())
    begins = (F.col("end") - F.col("bytes")).isin(cut_evenly(ends, shards))
    shard = F.sum(begins.cast("int")).over(order) - 1
    of_cell = placed.select("cell", shard.cast("int").alias("shard"))
    return ranked(rows.join(F.broadcast(of_cell), "cell").drop("cell"), ["shard"], [F.col("doc_id"), F.col("text_crc32")], "slot")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table in 40 shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
