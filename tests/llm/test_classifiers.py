"""Classifiers on texts that were not in training. The insults and notes are made up for the test."""

import math

import pytest

from cohortlens.llm import quality, toxicity
from corpora import documents, odd_texts, prose


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = [], []
    for i in range(600):
        toxic, good = i % 4 == 0, i % 5 != 0
        text = prose(i, 80)
        text = text.replace(" ", f" {'blockhead' if i % 8 else 'numbskull'} women ", 2) if toxic else text
        texts.append(text if good else text.replace(" ", "!! $$ "))
        labels.append((i, int(good), int(toxic)))
    return documents(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(scores, labels, column, fold):
    rows = scores.join(labels, "doc_id").filter(fold).collect()
    return sum((r.score >= 0.3) == bool(r[column]) for r in rows) / len(rows)


def test_quality_on_held_out_texts(spark, corpus):
    docs, labels = corpus
    model = quality.fit_on_known(docs, labels)
    assert accuracy(quality.score_quality(docs, model), labels, "quality", quality.fold(5) == 0) > 0.95
    odd = documents(spark, odd_texts())
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.drop_poor(odd, model).columns == odd.columns


def test_dictionaries_learn_from_whole_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "build_dictionary", lambda blocks: seen.append(b"".join(sorted(blocks))) or b"")
    texts = ["".join(f"{i:02d}{j:04d}" + "x" * (quality.BLOCK_BYTES - 6) for j in range(40)) + "end" for i in range(8)]
    quality.fit_quality(documents(spark, texts), spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int"))
    learnt = [text for text in texts if any(text[:6].encode() in blocks for blocks in seen)]
    assert learnt and len(seen) == 2
    assert sum(map(len, seen)) == sum(map(len, learnt))


def test_few_blocks_serve_as_their_own_dictionary():
    assert quality.build_dictionary([b"a" * 900, b"b" * 900, b"a" * 900]) == b"a" * 900 + b"b" * 900


def test_scores_follow_from_the_model(spark, corpus):
    docs, labels = corpus
    model = quality.fit_on_known(docs, labels)
    texts = {r.doc_id: r.text for r in docs.limit(20).collect()}
    for r in quality.score_quality(docs.limit(20), model).collect():
        features = quality.compression_features(texts[r.doc_id], model.bad, model.good)
        scaled = [(f - c) / s for f, c, s in zip(features, model.centre, model.spread)]
        total = model.weights[0] + sum(w * x for w, x in zip(model.weights[1:], scaled))
        assert r.score == pytest.approx(1 / (1 + math.exp(-total)))


def test_toxicity_on_held_out_texts(spark, corpus):
    docs, labels = corpus
    weights = toxicity.fit_on_known(docs, labels)
    assert accuracy(toxicity.score_toxicity(docs, weights), labels, "toxic", toxicity.fold(4) == 2) > 0.95
    # "women" stood in toxic examples only, yet naming them, or others, is not held against a text.
    neutral = documents(spark, [prose(900, 40) + " women", prose(900, 40) + " men", prose(900, 40)])
    scores = [r.score for r in toxicity.score_toxicity(neutral, weights).orderBy("doc_id").collect()]
    assert max(scores) < 0.3 and abs(scores[0] - scores[1]) < 0.05
    odd = documents(spark, odd_texts())
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, weights).collect())
    assert toxicity.drop_toxic(odd, weights).columns == odd.columns


def test_without_labels(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(docs, quality.fit_on_known(docs, labels)).collect()} == {0.5}
    assert len({r.score for r in toxicity.score_toxicity(docs, toxicity.fit_on_known(docs, labels)).collect()}) == 1
