"""Packing of tokenised documents into sequences of fixed length.

Documents become pieces of at most ``length`` tokens. How pieces share
sequences depends only on how many pieces there are of each length, so the
plan is made on that histogram, which never has more than ``length`` entries:

* A pattern says how many pieces of each length fill one sequence. The
  configuration linear program asks for the fewest patterns, counted with
  multiplicity, that cover the histogram. Multiplicative weights solve it:
  lengths that lag behind gain weight, and in every round a knapsack dynamic
  program prices the fillings of each room. Patterns are read off its table,
  one for each lagging length, among those worth nearly the most.
* The fractional solution is rounded down, then up where pieces are left. The
  few that still remain are filled greedily, best fit first.

The plan then goes back to Spark, where every piece finds its sequence from
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.bpe import shared_encoder, vocabulary
from cohortlens.llm.frames import map_rows
from cohortlens.llm.numbering import ranked
from cohortlens.session import checkpoint_root

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
PRICING_ROUNDS = 10
WEIGHT_STEP = 0.8
NEARLY = 0.98  # of the greatest worth: good enough for a pattern
ATTEMPTS = 6  # patterns for one length in a round


def price_rooms(values: np.ndarray) -> np.ndarray:
    """The greatest worth of pieces that fill each room exactly; ``values`` holds that of a piece of each length."""
    best = np.full(len(values), -np.inf)
    best[0] = 0
    for room in range(1, len(values)):
        best[room] = (best[room - 1 :: -1] + values[1 : room + 1]).max()
    return best


def read_pattern(length: int, values: np.ndarray, best: np.ndarray, free: np.ndarray, draw: np.random.Generator) -> Counter | None:
    """A piece of ``length`` and others that fill its sequence and are worth nearly the most; None if they run out."""
    pattern = Counter({length: 1})
    room = len(values) - 1 - length
    while room:
        worth = best[room - 1 :: -1] + values[1 : room + 1]
        good = np.flatnonzero((worth >= best[room] * NEARLY) & (free[1 : room + 1] > 0)) + 1
        if best[room] <= 0 or not len(good):
            return None
        share = np.cumsum(free[good] * good)
        chosen = int(good[np.searchsorted(share, draw.random() * share[-1])])
        pattern[chosen] += 1
        room -= chosen
    return pattern


def solve_patterns(counts: np.ndarray, rounds: int = PRICING_ROUNDS) -> list[tuple[Counter, float]]:
    """Fractional solution of the configuration linear program by multiplicative weights.

    Each round brings every length's coverage up to the same part of its
    count, where patterns that fill a sequence exactly can do so.
    """
    lengths = np.arange(len(counts))
    draw = np.random.default_rng(0)  # always the same plan for the same histogram
    free = counts.astype(float)
    uses: dict[tuple, float] = {}
    for part in np.arange(1, rounds + 1) / rounds:
        open_lengths = free > 1e-9
        if not open_lengths.any():
            break
        covered = 1 - free[open_lengths] / counts[open_lengths]
        # A length's price is its size, less if it is ahead of the others.
        values = np.full(len(counts), -np.inf)
        values[open_lengths] = lengths[open_lengths] * np.exp(-WEIGHT_STEP * (covered - covered.min()))
        best = price_rooms(values)
        for length in lengths[open_lengths][::-1].tolist():
            for _ in range(ATTEMPTS):
                behind = free[length] - (1 - part) * counts[length]
                if behind <= 1e-9:
                    break
                pattern = read_pattern(length, values, best, free, draw)
                if pattern:
                    used = min([behind / pattern[length], *(free[size] / n for size, n in pattern.items())])
                    for size, n in pattern.items():
                        free[size] -= n * used
                    key = tuple(sorted(pattern.items()))
                    uses[key] = uses.get(key, 0.0) + used
    return [(Counter(dict(key)), used) for key, used in uses.items()]


def round_patterns(patterns: list[tuple[Counter, float]], left: np.ndarray) -> list[tuple[Counter, int]]:
    """Whole uses of the patterns, rounded down and then up, largest fraction first; takes their pieces from ``left``."""
    down = [(pattern, int(used + 1e-9)) for pattern, used in patterns]
    up = [(pattern, 1) for pattern, _ in sorted(patterns, key=lambda x: -(x[1] % 1))]
    plan = []
    for pattern, wanted in down + up:
        times = int(min([wanted, *(left[size] // n for size, n in pattern.items())]))
        if times:
            plan.append((pattern, times))
            for size, n in pattern.items():
                left[size] -= n * times
    return plan


def fill_rest(left: np.ndarray) -> list[tuple[Counter, int]]:
    """Greedy patterns for the pieces left over: longest piece first, then an exact fit if there is one, else the best."""
    capacity = len(left) - 1
    present = np.flatnonzero(left).tolist()
    plan = []
    while present:
        pattern: Counter = Counter()
        room = capacity
        while room:
            if pattern and room <= capacity // 2:
                # One piece that fills the room, or two that do.
                one = left[1 : room + 1] > 0
                both = np.flatnonzero(one[: room - 1] & one[: room - 1][::-1]) + 1
                exact = [room] if one[-1] else next(([int(a), room - int(a)] for a in both if int(a) * 2 != room or left[a] > 1), [])
                if exact and all(left[length] > pattern[length] + exact.count(length) - 1 for length in exact):
                    pattern.update(exact)
                    break
            at = bisect.bisect_right(present, room) - 1
            while at >= 0 and left[present[at]] <= pattern[present[at]]:
                at -= 1
            if at < 0:
                break
            pattern[present[at]] += 1
            room -= present[at]
        times = int(min(left[length] // n for length, n in pattern.items()))
        for length, n in pattern.items():
            left[length] -= n * times
            if not left[length]:
                present.pop(bisect.bisect_left(present, length))
        plan.append((pattern, times))
    return plan


def plan_sequences(histogram: dict[int, int], length: int = SEQUENCE_TOKENS) -> list[tuple[Counter, int]]:
    """Patterns and how many sequences follow each, which together hold every piece of the histogram once."""
    left = np.zeros(length + 1, np.int64)
    for size, n in histogram.items():
        left[size] = n
    plan = []
    if left[length]:
        plan.append((Counter({length: 1}), int(left[length])))
        left[length] = 0
    if left.any():
        plan += round_patterns(solve_patterns(left), left)
        plan += fill_rest(left)
    return plan


def _cut(texts: DataFrame, vocabulary_json: str, length: int) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(vocabulary_json)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = shared_encoder(sent.value)
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
            ids += END_OF_DOCUMENT
            for piece, start in enumerate(range(0, len(ids), 4 * length)):
                part = ids[start : start + 4 * length]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    return map_rows(texts, work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, vocabulary_json: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens, using few sequences.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document is
    the ids of its whole text (none for a null text) and an end mark, id 0.
    Longer ones are cut into pieces of ``length`` tokens, the last may be
    shorter; others stay whole. Returns a row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place in
    the sequence; places are gapless from 0). Repeated rows are packed each.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = _cut(texts, vocabulary_json, length).checkpoint()
    histogram = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    # Pieces of one length go to the patterns in turn: a row for each stretch of ranks.
    taken: Counter = Counter()
    stretches, sequence = [], 0
    for pattern, times in plan_sequences(histogram, length):
        offset = 0
        for size, n in sorted(pattern.items(), reverse=True):
            stretches.append((size, taken[size], taken[size] + n * times, n, sequence, offset))
            taken[size] += n * times
            offset += size * n
        sequence += times
    plan = spark.createDataFrame(stretches, "length long, low long, high long, n long, sequence long, at long")
    place = F.col("rank") - F.col("low")
    return (
        ranked(pieces, ["length"], [F.col("doc_id"), F.col("piece")], "rank")
        .join(F.broadcast(plan), "length")
        .filter("rank >= low and rank < high")
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("sequence") + F.floor(place / F.col("n"))).alias("sequence_id"),
            (F.col("at") + F.col("length") * (place % F.col("n"))).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary())
