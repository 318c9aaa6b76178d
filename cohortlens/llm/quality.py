"""Quality scores from compression: good text shrinks most beside other good text.

Two zstandard dictionaries are trained, on good and on bad labelled texts. A
text is compressed with each, in short blocks, so that it cannot become its
own dictionary. The difference of the two sizes over the length of the text,
with the sizes themselves, is calibrated to a probability on labelled texts
that neither dictionary has seen.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import keep_rows, map_rows
from cohortlens.llm.labelled import fit_calibration, fold, sigmoid, training_sample
from cohortlens.session import checkpoint_root

SAMPLE_ROWS = 12_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1024
HELD_OUT_PARTS = 5
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for bad and good text, and the calibration: centre, spread and weights of the features."""

    bad: bytes
    good: bytes
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def build_dictionary(blocks: list[bytes]) -> bytes:
    """Train a dictionary; with too few blocks for that, their own content serves as one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(blocks))


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=1)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=1)
    return zstandard.ZstdCompressor(level=1, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def compression_features(text: str | None, bad: bytes, good: bytes) -> tuple[float, float, float]:
    """Size with the good dictionary less that with the bad one, size with the good one, and size without any; each over the text's length."""
    data = (text or "").encode()
    blocks = _blocks(data)
    with_bad = sum(len(_compressor(bad).compress(block)) for block in blocks)
    with_good = sum(len(_compressor(good).compress(block)) for block in blocks)
    length = len(data) + 20  # about what compression adds to nothing
    return (with_good - with_bad) / length, with_good / length, len(_compressor(None).compress(data)) / length


def _featured(docs: DataFrame, columns: str, bad: bytes, good: bytes) -> DataFrame:
    """``docs``, whose columns ``columns`` declares, with ``features`` in place of ``text``."""
    sent = docs.sparkSession.sparkContext.broadcast((bad, good))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = [compression_features(text.as_py(), *sent.value) for text in batch.column("text")]
        kept = [name for name in batch.schema.names if name != "text"]
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(features, pa.list_(pa.float64()))], [*kept, "features"])

    return map_rows(docs, work, f"{columns}, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from at most ``sample_rows`` labelled texts: half make the dictionaries, half the calibration.

    Dictionaries, calibration and scores all read whole texts. The driver
    trains the dictionaries, so it holds half of the sample.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad). Without texts
    of both kinds, every text scores the share of good ones (0.5 if none).
    """
    checkpoint_root(docs.sparkSession)
    sample = training_sample(docs, labels, "quality", sample_rows)
    half = F.pmod(F.xxhash64("text"), F.lit(2))  # copies of a text stay on one side

    def all_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            rows += [(label, block) for block in _blocks(text.encode())]
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["label", "block"])

    seen = map_rows(sample.filter(half == 0).dropDuplicates(["text"]), all_blocks, "label int, block binary").collect()
    blocks = {label: sorted(bytes(row.block) for row in seen if row.label == label) for label in (0, 1)}
    for own in blocks.values():
        random.Random(0).shuffle(own)
    bad, good = build_dictionary(blocks[0]), build_dictionary(blocks[1])
    rows = _featured(sample.filter(half == 1).select("label", "text"), "label int", bad, good).collect()
    known = np.array([row.label for row in rows], float)
    if not blocks[0] or not blocks[1] or len(set(known)) < 2:
        share = float(np.clip(np.mean([*known, *(row.label for row in seen)] or [0.5]), 0.001, 0.999))
        return QualityModel(bad, good, (0.0,) * 3, (1.0,) * 3, (float(np.log(share / (1 - share))), 0.0, 0.0, 0.0))
    features = np.array([row.features for row in rows])
    centre, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    weights = fit_calibration(np.c_[np.ones(len(features)), (features - centre) / spread], known)
    return QualityModel(bad, good, tuple(centre.tolist()), tuple(spread.tolist()), tuple(weights.tolist()))


def text_scores(texts: list[str | None], model: QualityModel) -> np.ndarray:
    features = np.array([compression_features(text, model.bad, model.good) for text in texts])
    return sigmoid(model.weights[0] + (features - model.centre) / model.spread @ np.array(model.weights[1:]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: good text likelier) for every row, from its whole text.

    Null and empty texts score alike, as what nothing compresses to.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text").to_pylist(), sent.value))], ["doc_id", "score"])

    return map_rows(texts, work, "doc_id long, score double")


def drop_poor(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores below ``threshold``; all columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda texts: text_scores(texts, sent.value) >= threshold)


def fit_on_known(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labels outside the held-out fifth."""
    return fit_quality(docs, labels.filter(fold(HELD_OUT_PARTS) != 0))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_known(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", (fold(HELD_OUT_PARTS) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
