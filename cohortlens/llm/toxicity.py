"""Toxicity scores from a word classifier that ignores whom a text speaks of.

A logistic regression over the words of a text learns from labelled examples.
Words for groups of people often stand in toxic examples without being toxic.
So each example that names a group is paired with a copy that names another
one instead, and training is penalised for every difference between the two
scores: what is left to tell toxic text is the wording around the name.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import keep_rows, map_rows
from cohortlens.llm.labelled import fold, sigmoid, training_sample
from cohortlens.session import checkpoint_root

SAMPLE_ROWS = 20_000
TERMS = 3000
MIN_TEXTS = 3
MIN_DEVIATIONS = 3.0
STEM_LETTERS = 5
RIDGE = 0.02
SWAP_PENALTY = 10.0
STEPS = 400
HELD_OUT_PARTS, HELD_OUT_PART = 4, 2
THRESHOLD = 0.3

# Terms that name groups of people; those of a line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind", "autistic"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)
_SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_WORD = re.compile(r"[^\W_]+")


def text_terms(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, and the first letters of longer ones (marked ``*``)."""
    return _with_stems(set(_WORD.findall(text.lower()))) if text else set()


def _with_stems(words: set[str]) -> set[str]:
    return words | {word[:STEM_LETTERS] + "*" for word in words if len(word) > STEM_LETTERS}


def swapped_terms(text: str) -> set[str] | None:
    """Terms of the text after naming other groups of people instead; None if it names none."""
    words = set(_WORD.findall(text.lower()))
    if words.isdisjoint(_SWAPS):
        return None
    return _with_stems({_SWAPS.get(word, word) for word in words})


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]], n_terms: int) -> np.ndarray:
    """Weights of the terms, the constant last, by gradient steps on the whole sample.

    ``rows`` holds the term numbers of each text; ``swaps`` the terms that a
    text loses and gains when it names another group.
    """

    def matrix(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate([*parts, np.empty(0, int)]).astype(int)

    row, term = matrix(rows)
    lost_row, lost = matrix([a for a, _ in swaps])
    gained_row, gained = matrix([b for _, b in swaps])
    weights, mean, square = np.zeros(n_terms + 1), np.zeros(n_terms + 1), np.zeros(n_terms + 1)
    share = np.clip(labels.mean(), 0.001, 0.999)
    weights[-1] = np.log(share / (1 - share))
    for step in range(1, STEPS + 1):
        wrong = sigmoid(np.bincount(row, weights[term], len(rows)) + weights[-1]) - labels
        slope = np.append(np.bincount(term, wrong[row], n_terms), wrong.sum()) / len(rows)
        slope[:-1] += RIDGE / 100 * weights[:-1]
        if swaps:
            change = np.bincount(gained_row, weights[gained], len(swaps)) - np.bincount(lost_row, weights[lost], len(swaps))
            pull = np.bincount(gained, change[gained_row], n_terms) - np.bincount(lost, change[lost_row], n_terms)
            slope[:-1] += SWAP_PENALTY * pull / len(swaps)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, float]:
    """Weights of terms, and of the constant under the empty string, learnt from at most ``sample_rows`` labelled texts.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). Without texts of both
    kinds there are no terms, and every text scores the share of toxic ones.
    """
    checkpoint_root(docs.sparkSession)
    sample = training_sample(docs, labels, "toxic", sample_rows)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        swapped = [swapped_terms(text) for text in texts]
        terms = [sorted(text_terms(text)) for text in texts]
        kind = pa.list_(pa.string())
        return pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, kind), pa.array([s and sorted(s) for s in swapped], kind)], ["label", "terms", "swapped"])

    known = map_rows(sample.select("text", "label"), work, "label int, terms array<string>, swapped array<string>").checkpoint()
    texts = {row.label: row.n for row in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not clean:
        share = (toxic + 0.01) / (toxic + clean + 1)
        return {"": float(np.log(share / (1 - share)))}

    # Keep the terms whose share among toxic texts differs most surely from that among clean ones.
    a, b = F.col("toxic") + 0.5, F.col("clean") + 0.5
    surely = F.abs(F.log(a / b * F.lit((clean + 1) / (toxic + 1)))) / F.sqrt(1 / a + 1 / b)
    counts = known.select("label", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).filter(f"toxic + clean >= {MIN_TEXTS}")
    chosen = [row.term for row in counts.filter(surely >= MIN_DEVIATIONS).orderBy(F.desc(surely), "term").limit(TERMS).collect()]
    number = {term: i for i, term in enumerate(dict.fromkeys([*chosen, *_SWAPS, *(t for t in _with_stems(set(_SWAPS)))]))}

    wanted = F.array(*[F.lit(term) for term in number])
    rows = known.select("label", F.array_intersect("terms", wanted).alias("terms"), F.array_intersect("swapped", wanted).alias("swapped")).collect()
    numbered = [np.array([number[t] for t in row.terms], int) for row in rows]
    swaps = [
        (np.array([number[t] for t in set(row.terms) - set(row.swapped)], int), np.array([number[t] for t in set(row.swapped) - set(row.terms)], int))
        for row in rows
        if row.swapped is not None
    ]
    weights = fit_weights(numbered, np.array([row.label for row in rows], float), swaps, len(number))
    return {"": float(weights[-1])} | {term: float(weights[i]) for term, i in number.items()}


def text_scores(texts: list[str | None], weights: dict[str, float]) -> np.ndarray:
    known = weights.keys()
    return sigmoid(np.array([weights[""] + sum(weights[term] for term in known & text_terms(text)) for text in texts]))


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) for every row, from its whole text.

    Null and empty texts have no terms and score as the constant alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(text_scores(batch.column("text").to_pylist(), sent.value))], ["doc_id", "score"])

    return map_rows(texts, work, "doc_id long, score double")


def drop_toxic(docs: DataFrame, weights: dict[str, float], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; all columns stay."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    return keep_rows(docs, lambda texts: text_scores(texts, sent.value) < threshold)


def fit_on_known(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Learn from the labels outside the held-out quarter."""
    return fit_toxicity(docs, labels.filter(fold(HELD_OUT_PARTS) != HELD_OUT_PART))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    weights = fit_on_known(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    held_out = (fold(HELD_OUT_PARTS) == HELD_OUT_PART).alias("held_out")
    return score_toxicity(docs, weights).select("doc_id", held_out, "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
