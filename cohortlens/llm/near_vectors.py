"""Near-duplicate embeddings by hashing to lattice points.

Vectors are scaled to length 1 and projected at random to eight dimensions,
where the E8 lattice packs points most densely. A vector goes into the cell of
its nearest lattice point and into the next nearest one, in each of twelve
independent tables. Vectors that meet in a cell are compared in full, in
double precision. Two vectors of cosine 0.93 meet with a probability of 0.98,
and closer ones almost surely.

Equal vectors go through the tables as one, and large cells are compared in
tiles of bounded size. A pair that meets in several cells counts in the first
of them only, so links are counted where they are found and never listed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import Forest, map_rows, map_tiles, tiled
from cohortlens.operators.graph import link_components
from cohortlens.session import checkpoint_root

MIN_COSINE = 0.93
TABLES = 12
CELLS_PER_TABLE = 2
SCALE = 0.9
TILE_ROWS = 1024


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from an E8 point to its neighbours."""
    steps = []
    for places in itertools.combinations(range(8), 2):
        for signs in itertools.product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[list(places)] = signs
            steps.append(step)
    steps += [np.array(signs) for signs in itertools.product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(steps)


_STEPS = _shortest_vectors()


def nearest_point(points: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: integers of even sum, or all of them moved by a half."""

    def even_sum(x: np.ndarray) -> np.ndarray:
        rounded = np.rint(x)
        odd = np.flatnonzero(rounded.sum(axis=1) % 2)
        error = x[odd] - rounded[odd]
        worst = np.abs(error).argmax(axis=1)
        rounded[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
        return rounded

    whole, half = even_sum(points), even_sum(points - 0.5) + 0.5
    nearer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray) -> np.ndarray:
    """Cell numbers of unit vectors, one row each: ``CELLS_PER_TABLE`` for every table in turn."""
    random = np.random.default_rng(20240502)
    out = []
    for _ in range(TABLES):
        points = vectors @ random.normal(scale=SCALE, size=(vectors.shape[1], 8))
        home = nearest_point(points)
        next_nearest = np.argsort(-((points - home) @ _STEPS.T), axis=1, kind="stable")[:, : CELLS_PER_TABLE - 1]
        for cell in [home, *(home + _STEPS[next_nearest[:, i]] for i in range(CELLS_PER_TABLE - 1))]:
            # Doubled coordinates are whole numbers below 128, a byte each.
            out.append((2 * cell).astype(np.int8).copy().view(np.int64)[:, 0])
    return np.stack(out, axis=1)


def _place(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cells of the vectors of a batch; those of one size are projected together."""
    vectors = [np.array(v, float) for v in batch.column("embedding").to_pylist()]
    cells: list[list[int]] = [[] for _ in vectors]
    for size in {len(v) for v in vectors}:
        rows = [i for i, v in enumerate(vectors) if len(v) == size]
        block = np.array([vectors[i] / np.abs(vectors[i]).max() for i in rows])
        for i, own in zip(rows, lattice_cells(block / np.linalg.norm(block, axis=1)[:, None])):
            cells[i] = own.tolist()
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], [*batch.schema.names, "cells"])


def _link(tile: pa.Table) -> pa.RecordBatch | None:
    """Links of each vector with the others of a tile, and a spanning forest of them."""
    if tile.num_rows < 2:
        return None
    ids, side, copies = (tile.column(name).to_numpy() for name in ("vec_id", "_side", "copies"))
    cells = np.array(tile.column("cells").to_pylist()).reshape(len(ids), TABLES, CELLS_PER_TABLE)
    vectors = np.array(tile.column("embedding").to_pylist(), float)
    vectors /= np.abs(vectors).max(axis=1)[:, None]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    table, cell = tile.column("table_no")[0].as_py(), tile.column("cell")[0].as_py()
    within = tile.column("_lo")[0] == tile.column("_hi")[0]
    near = np.triu(vectors @ vectors.T >= MIN_COSINE, 1)
    if not within:
        near &= side[:, None] != side
    links, forest, edges = np.zeros(len(ids), np.int64), Forest(len(ids)), []
    for i in np.flatnonzero(near.any(axis=1)).tolist():
        others = np.flatnonzero(near[i])
        shared = cells[others][:, : table + 1, :, None] == cells[i][: table + 1, None, :]
        met_before = shared[:, :table].any(axis=(1, 2, 3)) | (shared[:, table].any(axis=2) & (cells[others][:, table] < cell)).any(axis=1)
        others = others[~met_before]
        links[i] += copies[others].sum()
        links[others] += copies[i]
        edges += [(i, j) for j in others.tolist() if forest.join(i, j)]
    counted = np.flatnonzero(links)
    a = [*ids[counted], *(ids[i] for i, _ in edges)]
    b = [*(None for _ in counted), *(int(ids[j]) for _, j in edges)]
    n = [*links[counted], *(0 for _ in edges)]
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(n, pa.int64())], ["a", "b", "n"])


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors of the same label whose cosine is 0.93 or more.

    Takes ``vec_id``, ``embedding`` (array of numbers) and ``label``; other
    columns are ignored. Returns a row per row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id that links
    lead to, itself included) and ``kept`` (vec_id = component_id).

    A vector that is null, empty, all zero or holds a null or a number that
    is not finite is linked with nothing, nor is one without a label. Vectors
    of different sizes are never linked. A ``vec_id`` names one vector: different
    vectors under one id count as one, each row with the links of all.
    """
    checkpoint_root(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    classed = rows.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = classed.filter("embedding is not null").groupBy("label", "embedding")
    classes = classes.agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).withColumn("label", F.xxhash64("label"))
    classes = classes.withColumn("size", F.size("embedding"))
    names = "label long, embedding array<double>, vec_id long, copies long, size int"
    placed = map_rows(classes, _place, f"{names}, cells array<long>").checkpoint()

    # Which cells hold several vectors is found on the cell numbers alone.
    member = placed.select("vec_id", "label", "size", F.posexplode("cells").alias("place", "cell"))
    member = member.select("vec_id", "label", "size", F.floor(F.col("place") / CELLS_PER_TABLE).cast("int").alias("table_no"), "cell")
    group = ["label", "size", "table_no", "cell"]
    shared = member.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    together = member.join(shared, group).join(placed.select("vec_id", "embedding", "copies", "cells"), "vec_id")
    found = map_tiles(tiled(together, group, "n", F.col("vec_id"), TILE_ROWS), group, _link, "a long, b long, n long").checkpoint()

    components = link_components(found, "a", "b").toDF("least", "component_id")
    links = found.groupBy("a").agg(F.sum("n").alias("links")).withColumnRenamed("a", "least")
    of_class = placed.select(F.col("vec_id").alias("least"), "label", "embedding", "copies").join(components, "least", "left").join(links, "least", "left")
    out = classed.withColumn("label", F.xxhash64("label")).join(of_class, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "least", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))
    return out.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
