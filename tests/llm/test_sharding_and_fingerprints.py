"""Shards against all possible cuts; fingerprints by the properties that they promise."""

import itertools
import random
import zlib

from pyspark.sql import functions as F

from cohortlens.llm.fingerprints import anchor_set, likeness, positional_anchors, with_next_text
from cohortlens.llm.sharding import cut_evenly, shard_documents, smallest_capacity
from corpora import documents, odd_texts, prose


def test_capacity_is_the_least_possible():
    rng = random.Random(1)
    for _ in range(500):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))], rng.randint(1, 5)
        ends = list(itertools.accumulate(sizes))
        cuts = itertools.combinations(range(1, len(sizes)), min(shards, len(sizes)) - 1)
        least = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *c, len(sizes)])) for c in cuts)
        assert smallest_capacity(ends, shards) == least
        starts = cut_evenly(ends, shards)
        assert starts[0] == 0 and len(starts) <= shards and max(b - a for a, b in itertools.pairwise([*starts, ends[-1]])) <= least


def test_shards_are_even_and_keep_copies_together(spark):
    texts = odd_texts()[:7] + [prose(i, 50) for i in range(600)] + [prose(7, 50)] * 100
    rows = shard_documents(documents(spark, texts), 10).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 16, zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows)
    shards = {s: [r for r in rows if r.shard == s] for s in range(10)}
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert len({r.shard for r in rows if texts[r.doc_id] == prose(7, 50)}) == 1
    bytes_in = sorted(sum(r.size for r in own) for own in shards.values())
    assert bytes_in[-2] < 1.05 * bytes_in[0]  # all but the one with the copies
    assert shard_documents(documents(spark, []), 10).count() == 0


def test_many_shards_are_all_used(spark):
    docs = spark.range(34_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    assert shard_documents(docs, 17_000).select("shard").distinct().count() > 16_900


def test_anchors_do_not_depend_on_what_stands_around(spark):
    passage, before = prose(3, 80), prose(4, 33)
    df = spark.createDataFrame([(passage, before + " " + passage + " " + prose(5, 20))], "a string, b string")
    row = df.select(positional_anchors(F.col("a")).alias("a"), positional_anchors(F.col("b")).alias("b")).first()
    assert 15 < len(row.a) < 65
    assert {(x.word + 33, x.anchor) for x in row.a} <= {(x.word, x.anchor) for x in row.b}


def test_odd_texts_have_fingerprints(spark):
    out = documents(spark, odd_texts()).select("doc_id", anchor_set(F.col("text")).alias("s"), likeness(anchor_set(F.col("text")), anchor_set(F.col("text"))).alias("same"))
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r.same == 1.0 for r in rows.values()) and rows[5].s == rows[6].s
    assert rows[0].s == rows[1].s == rows[2].s == [] and len(rows[3].s) == 1


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [prose(seed, 5 + seed % 3) for seed in range(180)]
    sets = [tuple(r.s) for r in documents(spark, texts).select(anchor_set(F.col("text")).alias("s")).collect()]
    assert all(sets) and len(set(sets)) == len(set(texts))


def test_next_text_goes_round(spark):
    rows = with_next_text(documents(spark, ["a", None, "c", "d"], first_id=5)).collect()
    assert {r.doc_id: r.next_text for r in rows} == {8: "c", 7: "", 6: "a", 5: "d"}
    assert with_next_text(documents(spark, [])).count() == 0


def test_white_space_around_a_text_is_no_word(spark):
    texts = ["foo bar", "\nfoo bar\t", "\t\n \r", " "]
    rows = documents(spark, texts).select(anchor_set(F.col("text")).alias("anchors")).collect()
    assert rows[0] == rows[1] and len(rows[0].anchors) == 1
    assert rows[2].anchors == rows[3].anchors == []
