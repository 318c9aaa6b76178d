"""A Merkle tree over a dataset, and the check of received documents against it.

Each language has a tree over its documents, and a last tree joins the
languages' roots. The leaves are worked on in blocks of 4,096 neighbours. Most
of what their proofs need, a block has itself; together they lack only the
nodes beside the block's own way up. Each block works out these places, gets
the nodes once, derives the nodes that its leaves share, and writes every
single proof from both.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.ranking import positions
from cohortlens.session import checkpoint_root

BLOCK_LEVELS = 12  # a block holds 2 ** 12 neighbouring nodes
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "tree long, size long, level int, at long, digest string"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a document's fields, each as its length in bytes, a colon and the value, or '-' if null."""
    values = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height(size: Column) -> Column:
    """Levels of a tree above its ``size`` leaves."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _digest(joined: str) -> str:
    return hashlib.sha256(joined.encode()).hexdigest()


def grow(nodes: list[str], levels: int) -> list[list[str]]:
    """A block's nodes and those above them, level by level: two neighbours make one, a single last one makes one too."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return out


def _grow_blocks(nodes: DataFrame, block_levels: int, whole: bool) -> DataFrame:
    """The nodes above ``nodes``, up to the top of each block; ``whole``: with those on the way there."""

    def work(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        tree, size, level, at = (block[name][0].as_py() for name in ("tree", "size", "level", "at"))
        levels = min(block_levels, (size - 1).bit_length() - level)
        grown = grow(block["digest"].to_pylist(), levels)
        rows = [
            (tree, size, level + up, (at >> up) + i, digest)
            for up in range(1 if whole else levels, levels + 1)
            for i, digest in enumerate(grown[up])
        ]
        kinds = {"tree": pa.int64(), "size": pa.int64(), "level": pa.int32(), "at": pa.int64(), "digest": pa.string()}
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], names=list(kinds))

    return nodes.groupBy("tree", F.shiftright("at", block_levels).alias("block")).applyInArrow(work, NODE)


def _climb(nodes: DataFrame, block_levels: int) -> DataFrame:
    """``nodes``, all of one level in each tree, and everything above them; each round climbs a block's levels."""
    out = nodes
    while True:
        below = nodes.filter(F.col("level") < height(F.col("size")))
        if below.isEmpty():
            return out
        made = _grow_blocks(below, block_levels, whole=True).checkpoint()
        out = out.union(made)
        nodes = made.join(made.groupBy("tree").agg(F.max("level").alias("level")), ["tree", "level"]).select(made.columns)


def _ways_up(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each node of ``items``, the nodes beside its way to the root.

    Adds ``way``: for each level, whether the other node stands left, and its digest; null where there is none.
    """
    levels = F.when(F.col("level") < height(F.col("size")), F.sequence("level", height(F.col("size")) - 1))
    own = F.expr("shiftright(at, step - level)")
    places = items.select("*", F.explode_outer(levels).alias("step")).withColumn("beside", own.bitwiseXOR(F.lit(1)))
    there = nodes.select("tree", F.col("level").alias("step"), F.col("at").alias("beside"), "digest")
    found = places.join(there, ["tree", "step", "beside"], "left")
    step = F.struct("step", (F.col("beside") % 2 == 0).alias("left"), "digest")
    way = F.sort_array(F.collect_list(F.when(F.col("step").isNotNull(), step)))
    return found.groupBy(*items.columns).agg(way.alias("way"))


def _prove(leaves: pa.Table, ways: pa.Table, block_levels: int) -> pa.Table:
    """Proofs of a block's leaves, and the roots that the received documents lead to."""
    leaves = leaves.sort_by("at")
    size = leaves["size"][0].as_py()
    levels = min(block_levels, (size - 1).bit_length())
    grown = grow(leaves["leaf"].to_pylist(), levels)
    way, language_way = (ways[name][0].as_py() for name in ("way", "language_way"))
    digest = cache(_digest)  # most documents pass through nodes that others passed

    def climb(node: str, steps: list[dict]) -> str:
        for step in steps:
            other = step["digest"] or ""
            node = digest(other + node if step["left"] else node + other)
        return node

    subroot = climb(grown[-1][0], way)
    root = climb(subroot, language_way)
    fetched = [step["digest"] for step in way + language_way if step["digest"]]
    proofs, folded = [], []
    for i, received in enumerate(leaves["received"].to_pylist()):
        inside = []
        for level in range(levels):
            beside = (i >> level) ^ 1
            other = grown[level][beside] if beside < len(grown[level]) else None
            inside.append({"left": beside % 2 == 0, "digest": other})
        proofs.append([step["digest"] for step in inside if step["digest"]] + fetched)
        folded.append(None if received is None else climb(received, inside + way + language_way))
    same = [pa.array([value] * len(leaves), pa.string()) for value in (subroot, root)]
    return pa.table(
        [leaves["doc_id"], leaves["leaf"], *same, pa.array(proofs, pa.list_(pa.string())), pa.array(folded, pa.string())],
        names=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"],
    )


def check_documents(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every document's place in the dataset, and check what was received against the dataset's root.

    Takes a row per document: ``doc_id``, ``lang``, ``leaf`` (its digest in
    the dataset, see ``leaf_digest``) and ``received`` (the digest of the copy
    at hand, null if there is none). Other columns are ignored. In a language,
    null being one, leaves stand in the order of ``doc_id``, nulls first, then
    of their digests; repeated rows are leaves each. Languages stand in the
    order of their bytes, null first.

    Returns a row per document: ``doc_id``, ``leaf``, ``subroot`` (of its
    language), ``root``, ``proof`` (the nodes beside its way up), ``folded_root``
    (where the received copy leads with that proof) and ``verified``.
    """
    checkpoint_root(leaves.sparkSession)
    stored = leaves.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "leaf", "received").checkpoint()
    placed = positions(stored, [F.col(name).asc_nulls_first() for name in ("lang", "doc_id", "leaf", "received")])
    sizes = placed.groupBy("lang").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("size"))
    languages = positions(sizes, [F.col("lang").asc_nulls_first()], "tree")
    nodes = placed.join(languages.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "tree", "size", F.lit(0).alias("level"), (F.col("position") - F.col("start")).alias("at"), "doc_id", "leaf", "received"
    )

    tops = _grow_blocks(nodes.withColumnRenamed("leaf", "digest").select("tree", "size", "level", "at", "digest"), block_levels, whole=False).checkpoint()
    upper = _climb(tops, block_levels)
    subroots = upper.filter(F.col("level") == height(F.col("size"))).select(
        F.lit(0).cast("long").alias("tree"), F.lit(languages.count()).cast("long").alias("size"), F.lit(0).alias("level"), (F.col("tree") - 1).alias("at"), "digest"
    )
    language_ways = _ways_up(subroots.drop("digest"), _climb(subroots, block_levels)).select((F.col("at") + 1).alias("tree"), F.col("way").alias("language_way"))
    ways = _ways_up(tops.drop("digest"), upper).join(language_ways, "tree").select("tree", F.col("at").alias("block"), "way", "language_way")

    blocks = nodes.withColumn("block", F.shiftright("at", block_levels)).groupBy("tree", "block")
    proofs = blocks.cogroup(ways.groupBy("tree", "block")).applyInArrow(
        lambda leaves, way: _prove(leaves, way, block_levels), "doc_id long, leaf string, subroot string, root string, proof array<string>, folded_root string"
    )
    return proofs.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
