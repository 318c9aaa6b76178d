"""Near-duplicate documents by a multi-index join over MinHash signatures.

1. Every text becomes its set of distinct five-word shingles and a signature
   of 64 MinHash symbols of 16 bits. Two sets of similarity 0.75 differ in 16
   symbols on average, with a standard deviation of 3.5.
2. The signature is cut into 16 chunks of 4 symbols. If two signatures differ
   in at most 31 symbols, then by the pigeonhole principle some chunk differs
   in at most one. Each chunk is therefore indexed four times, leaving out one
   symbol each time, and every such pair shares an index key for certain.
3. Signatures under a shared key are compared; those within distance 31 form
   families. This misses a pair of similarity 0.75 or more with a probability
   below 0.00003.
4. Within a family the full shingle sets decide, and linked documents form
   components.

Documents with equal shingle sets go through steps 2 to 4 as one. Large key
groups and families are compared in tiles of bounded size, and a tile returns
a spanning forest of its links, never all of its pairs. A large family is first
compared with one part of it, and only what that leaves apart with all.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import Forest, free_name, map_rows, map_tiles, tiled
from cohortlens.operators.graph import hand_out, link_components, sized_components
from cohortlens.session import checkpoint_root, join_path

SHINGLE_WORDS = 5
SYMBOLS = 64
CHUNK = 4
MAX_DISTANCE = 2 * (SYMBOLS // CHUNK) - 1
KEY_TILE_ROWS = 1024
TEXT_TILE_ROWS = 512
SHINGLES_PER_ROW = 4000
# Places in the bitmap of wanted documents, 8 MB at any table size.
BITMAP_PLACES = 2**26

_ODD = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(20240501).integers(1, 2**32, (2, SYMBOLS), dtype=np.uint64).astype(np.uint32)
_MULTIPLY, _ADD = _seeds[0] | np.uint32(1), _seeds[1]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a UTF-8 text.

    Words are separated by ASCII white space; A-Z count as a-z. A text with
    fewer than five words has one shingle, all its words; one without words
    has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * _ODD + hashes[i : len(words) - width + 1 + i]
    return np.unique(_mix(rolled))


def signature(shingles: np.ndarray) -> np.ndarray:
    """64 symbols of 16 bits: for each of 64 hash functions, the last bits of the smallest value."""
    least = np.full(SYMBOLS, 2**32 - 1, np.uint32)
    folded = shingles.astype(np.uint32)
    for start in range(0, len(folded), 512):
        block = folded[start : start + 512, None] * _MULTIPLY
        block += _ADD
        np.minimum(least, block.min(axis=0), out=least)
    return (_mix(least.astype(np.uint64) * _ODD) >> np.uint64(48)).astype(np.uint16)


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """Index keys of each signature: one for each chunk and symbol of it left out."""
    keys = []
    for chunk in range(0, SYMBOLS, CHUNK):
        for left_out in range(chunk, chunk + CHUNK):
            key = np.full(len(signatures), left_out, np.uint64)
            for i in range(chunk, chunk + CHUNK):
                if i != left_out:
                    key = _mix(key * _ODD + signatures[:, i])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, digests, signatures = [], [], []
    for text in batch.column("text"):
        shingles = shingle_set(text.as_py())
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
        signatures.append(signature(shingles).tobytes() if len(shingles) else None)
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
        ["doc_id", "n_shingles", "digest", "signature"],
    )


def _keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
    keys = index_keys(signatures)
    ids = np.repeat(batch.column("doc_id").to_numpy(), keys.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel())], ["doc_id", "key"])


def _comparable(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, blocks, set sizes and signatures of a tile."""
    signatures = np.frombuffer(b"".join(tile.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
    return tile.column("doc_id").to_numpy(), tile.column("_side").to_numpy(), tile.column("n_shingles").to_numpy(), signatures


def _candidates(i: int, sizes: np.ndarray, signatures: np.ndarray, meets: np.ndarray | bool) -> np.ndarray:
    """Later rows of the tile, of those that row i meets, that it may be linked with, nearest signatures first."""
    small, large = np.minimum(sizes[i + 1 :], sizes[i]), np.maximum(sizes[i + 1 :], sizes[i])
    rows = np.flatnonzero((100 * small >= 75 * large) & meets) + i + 1
    distance = (signatures[rows] != signatures[i]).sum(axis=1)
    near = distance <= MAX_DISTANCE
    return rows[near][np.argsort(distance[near], kind="stable")]


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _near_signatures(tile: pa.Table) -> pa.RecordBatch | None:
    """A spanning forest of the signatures within the distance, among those under one key."""
    if tile.num_rows < 2:
        return None
    ids, side, sizes, signatures = _comparable(tile)
    within = tile.column("_lo")[0] == tile.column("_hi")[0]
    forest, out = Forest(len(ids)), []
    for i in range(len(ids) - 1):
        for j in _candidates(i, sizes, signatures, within | (side[i + 1 :] != side[i])).tolist():
            if forest.join(i, j):
                out.append((ids[i], ids[j]))
    return _edges(out)


def _link_texts(tile: pa.Table, forest: Forest, meet: Callable[[int], np.ndarray | bool]) -> list[tuple[int, int]]:
    """Join texts of one family whose full shingle sets confirm it; ``meet`` tells which later rows a row is compared with."""
    _, _, sizes, signatures = _comparable(tile)
    texts = tile.column("text")
    sets: dict[int, np.ndarray] = {}

    def shingles(i: int) -> np.ndarray:
        if i not in sets:
            sets[i] = shingle_set(texts[i].as_py())
        return sets[i]

    out = []
    for i in range(len(sizes) - 1):
        for j in _candidates(i, sizes, signatures, meet(i)).tolist():
            if forest.find(i) != forest.find(j):
                a, b = shingles(i), shingles(j)
                places = np.searchsorted(a, b)
                shared = int((a[np.minimum(places, len(a) - 1)] == b).sum())
                # A doc_id may come with a second text, whose set is not the one that was signed.
                signed = len(a) == sizes[i] and len(b) == sizes[j]
                if signed and 100 * shared >= 75 * (len(a) + len(b) - shared):
                    forest.join(i, j)
                    out.append((i, j))
    return out


def _similar(tile: pa.Table) -> pa.RecordBatch | None:
    """A spanning forest of the links among the texts of a tile."""
    if tile.num_rows < 2:
        return None
    ids, side, _, _ = _comparable(tile)
    within = tile.column("_lo")[0] == tile.column("_hi")[0]
    return _edges([(ids[i], ids[j]) for i, j in _link_texts(tile, Forest(len(ids)), lambda i: within | (side[i + 1 :] != side[i]))])


def _similar_to_first(tile: pa.Table) -> pa.RecordBatch | None:
    """Links of a block with the first one: ``a`` leads to each ``b`` of its component.

    ``main`` marks what hangs together with the largest component inside the
    first block. All tiles of a family see the same one.
    """
    ids, side, _, _ = _comparable(tile)
    forest = Forest(len(ids))
    _link_texts(tile, forest, lambda i: (side[i] == 0) & (side[i + 1 :] == 0))
    inside: dict[int, list[int]] = {}
    for i in np.flatnonzero(side == 0).tolist():
        inside.setdefault(forest.find(i), []).append(int(ids[i]))
    if not inside:
        return None
    largest = max(inside, key=lambda root: (len(inside[root]), -min(inside[root])))
    _link_texts(tile, forest, lambda i: side[i + 1 :] != side[i])
    roots = np.array([forest.find(i) for i in range(len(ids))])
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    return pa.RecordBatch.from_arrays([pa.array(least[roots]), pa.array(ids), pa.array(roots == forest.find(largest))], ["a", "b", "main"])


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``texts`` of all ``members`` (by ``doc_id``) and of few others, picked where they are read.

    A join moves every text, though most documents have no near copy. This
    sends a bitmap of hashed ids to the texts instead, so that a join after it
    moves little more than it needs.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITMAP_PLACES)) + 1
    bucket, bit = F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place)
    wanted = members.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = texts.select("*", bucket).join(F.broadcast(wanted), "_bucket")
    return found.filter(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1).select(*texts.columns)


def _family_links(families: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join what comparing all texts of each family would join.

    ``families`` holds ``doc_id``, ``family``, ``n`` (its members),
    ``n_shingles`` and ``signature``. Families of near copies mostly hang
    together through any part of them. So all texts are compared with the
    family's first block only, and the main component that this gives is not
    compared within itself again. What is left meets the whole family. A
    family of one block is done at once.
    """
    shingles = families.groupBy("family").agg(F.sum("n_shingles").alias("total"))
    # Long texts count for more than a row, so that a block is bounded in size too.
    weight = F.greatest("n", F.ceil(F.col("total") / F.lit(SHINGLES_PER_ROW)))
    families = hand_out(families, shingles, "doc_id", "family").withColumn("n", weight).drop("total").checkpoint()
    texts = texts_of(families, texts)
    tiles = tiled(families.join(texts, "doc_id"), ["family"], "n", F.col("doc_id"), TEXT_TILE_ROWS)
    first = map_tiles(tiles.filter("_lo = 0"), ["family"], _similar_to_first, "a long, b long, main boolean").checkpoint()
    links = first.select("a", "b")

    joined = first.filter("main").select(F.col("b").alias("doc_id"), F.lit(True).alias("main")).distinct()
    large = families.filter(F.col("n") > TEXT_TILE_ROWS).join(joined, "doc_id", "left").withColumn("main", F.coalesce("main", F.lit(False)))
    counts = large.groupBy("family", "n").agg(F.count_if("main").alias("settled"), F.count_if(~F.col("main")).alias("rest"))
    block_rows = F.lit(TEXT_TILE_ROWS) * (F.col("settled") + F.col("rest")) / F.col("n")
    blocks = counts.filter("rest > 0").select("family", *[F.ceil(F.col(part) / block_rows).cast("int").alias(part) for part in ("settled", "rest")])
    left = hand_out(large.drop("n"), blocks, "doc_id", "family").filter("rest > 0").checkpoint()
    if left.isEmpty():
        return links

    # The main component's blocks come first and meet only those of the rest.
    place = F.xxhash64("doc_id")
    own = F.when(F.col("main"), F.pmod(place, F.greatest("settled", F.lit(1)))).otherwise(F.col("settled") + F.pmod(place, "rest")).cast("int")
    others = F.sequence(F.when(F.col("main"), F.col("settled")).otherwise(0), F.col("settled") + F.col("rest") - 1)
    again = left.select("doc_id", "family", "n_shingles", "signature", own.alias("_side"), F.explode(others).alias("_other")).join(texts, "doc_id")
    again = again.withColumn("_lo", F.least("_side", "_other")).withColumn("_hi", F.greatest("_side", "_other")).drop("_other")
    return links.union(map_tiles(again, ["family"], _similar, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose word shingles overlap by 75 percent or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    one row per distinct doc_id: ``doc_id``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest doc_id that links lead to, itself
    included) and ``kept`` (doc_id = component_id).

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows without a doc_id are left out. If a doc_id comes with several texts,
    the text with the most shingles counts. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.encode("text", "UTF-8").alias("text")).filter("doc_id is not null")
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    signed = map_rows(texts, _sign, schema).groupBy("doc_id").agg(F.max(F.struct("n_shingles", "digest", "signature")).alias("s"))
    signed = signed.select("doc_id", "s.*").checkpoint()

    # One document stands for all with the same shingle set.
    classes = signed.filter("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s"))
    classes = classes.select("digest", "s.*").checkpoint()

    keys = map_rows(classes.select("doc_id", "signature"), _keys, "doc_id long, key long")
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = keys.join(shared, "key").join(classes.drop("digest"), "doc_id")
    near = map_tiles(tiled(members, ["key"], "n", F.col("doc_id"), KEY_TILE_ROWS), ["key"], _near_signatures, "a long, b long")
    families = sized_components(near, "a", "b").toDF("doc_id", "family", "n")

    linked = _family_links(families.join(classes.drop("digest"), "doc_id"), texts)
    components = link_components(linked, "a", "b").toDF("least", "component_id")

    of_class = classes.select("digest", F.col("doc_id").alias("least")).join(components, "least", "left")
    of_class = of_class.select("digest", F.coalesce("component_id", "least").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "digest").join(of_class, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one of the smallest doc_id; all columns stay.

    Rows are compared one by one, whatever their doc_id: of a row that is
    repeated one stays, different texts under one doc_id are judged each by
    itself, and rows without a doc_id take part, but stay only if no row of
    their group has one. Rows without words are linked with nothing and stay.
    """
    path = join_path(checkpoint_root(docs.sparkSession), f"rows-{uuid.uuid4().hex}")
    row = free_name(docs, "row_no")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    ids = rows.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
