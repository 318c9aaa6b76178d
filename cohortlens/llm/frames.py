"""Helpers for running Python over Arrow batches, by row and by bounded group.

Python runs inside tasks over batches that Spark partitioned; groups that
could grow without limit are first cut into tiles (see ``tiled``), so that no
task has to hold one whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_rows(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to all rows of ``df``, in batches of at most ``ROWS_AT_ONCE`` rows.

    Python objects take many times the room of an Arrow batch, so only those of a small part of it exist at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield work(batch.slice(start, ROWS_AT_ONCE))

    return df.mapInArrow(run, schema)


def keep_rows(df: DataFrame, wanted: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """Rows of ``df`` whose ``text`` is wanted; ``wanted`` judges the texts of a batch at once."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(wanted(batch.column("text").to_pylist())))

    return map_rows(df, work, df.schema)


def tiled(df: DataFrame, group: list[str], rows_in_group: str, key: Column, tile_rows: int) -> DataFrame:
    """Cut each group into blocks of about ``tile_rows`` rows and pair the blocks up.

    Adds ``_lo``, ``_hi`` (the two blocks of the tile) and ``_side`` (the
    row's own block). Any two rows of a group meet in exactly one tile:
    rows of one block in the tile with ``_lo = _hi``, others in the tile of
    their two blocks, where ``_side`` differs.
    """
    blocks = F.ceil(F.col(rows_in_group) / F.lit(tile_rows)).cast("int")
    own = F.pmod(F.xxhash64(key), blocks).cast("int")
    out = df.withColumn("_side", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return out.withColumn("_lo", F.least("_side", "_other")).withColumn("_hi", F.greatest("_side", "_other")).drop("_other", rows_in_group)


def map_tiles(df: DataFrame, group: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each tile, given together as one Arrow table.

    Many small tiles share a task: rows are sorted by tile and read as a
    stream, so a task holds one tile and one batch at a time.
    """
    keys = [*group, "_lo", "_hi"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def finish() -> Iterator[pa.RecordBatch]:
            if held:
                out = work(pa.Table.from_batches(held))
                held.clear()
                if out is not None and out.num_rows:
                    yield out

        for batch in batches:
            if not batch.num_rows:
                continue
            changed = np.zeros(batch.num_rows - 1, bool)
            for name in keys:
                values = batch.column(name).to_numpy(zero_copy_only=False)
                changed |= values[1:] != values[:-1]
            starts = [0, *(np.flatnonzero(changed) + 1), batch.num_rows]
            for start, end in zip(starts[:-1], starts[1:]):
                tile = tuple(batch.column(name)[start].as_py() for name in keys)
                if tile != last:
                    yield from finish()
                    last = tile
                held.append(batch.slice(start, end - start))
        yield from finish()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


class Forest:
    """Union-find over positions 0..n-1."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, x: int, y: int) -> bool:
        """Join two trees; False if they were one already."""
        x, y = self.find(x), self.find(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        return True
