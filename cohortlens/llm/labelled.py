"""What the text classifiers share: their bounded training sample and their calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(parts: int):
    """The part, 0 to ``parts`` - 1, that a row's doc_id puts it into; learning leaves one part out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts, drawn by a hash of doc_id: ``doc_id``, ``text``, ``label``.

    Rows without a doc_id, a text or a label of 0 or 1 are left out. The drawn
    labels are few by construction, so they are broadcast to the texts.
    """
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    usable = usable.filter("doc_id is not null and label in (0, 1)").dropDuplicates(["doc_id"])
    # Hashes are even, so the smallest lie below this share of their range; only these are sorted.
    share = min(1.0, (2 * rows + 1000) / max(1, usable.count()))
    low = usable.filter(F.xxhash64("doc_id") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    drawn = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.filter("text is not null").join(F.broadcast(drawn), "doc_id").checkpoint()


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_calibration(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the first column is taken for the constant."""
    weights = np.zeros(features.shape[1])
    for _ in range(40):
        p = sigmoid(features @ weights)
        curvature = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(curvature, features.T @ (p - labels) + ridge * weights)
    return weights
