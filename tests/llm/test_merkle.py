"""The dataset's tree and its proofs against a plain recomputation."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.merkle import LEAF_FIELDS, check_documents, leaf_digest
from corpora import odd_texts


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves):
    """The root of the leaves, and the nodes beside each leaf's way up."""
    proofs = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        next_leaves, next_under = [], []
        for i in range(0, len(leaves), 2):
            pair = leaves[i : i + 2]
            if len(pair) == 2:
                for below, other in zip(under[i : i + 2], reversed(pair)):
                    for leaf in below:
                        proofs[leaf].append(other)
            next_leaves.append(digest(*pair))
            next_under.append(sum(under[i : i + 2], []))
        leaves, under = next_leaves, next_under
    return leaves[0], proofs


def changed(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 0


@pytest.mark.parametrize("levels", [12, 2])
def test_equals_plain_trees(spark, levels):
    """With blocks of four leaves, small tables already climb in several rounds."""
    texts = odd_texts()
    langs = [None, "de", "en", "en", "en", "é", "", "zh"]
    docs = [(i, ["web", None][i % 2], "one" if i == 70 else langs[i * i % 8], None if i % 5 == 4 else i, texts[i % len(texts)]) for i in range(97)]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").withColumn("at", F.lit("x"))
    more = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), more, F.col("text"))
    rows = check_documents(table.select("*", leaf_digest(*map(F.col, LEAF_FIELDS)).alias("leaf"), received.alias("received")), levels).collect()
    got = {row.doc_id: row for row in rows}
    assert len(rows) == len(docs)

    trees = {}
    for lang in sorted({doc[2] for doc in docs}, key=lambda x: (x is not None, (x or "").encode())):
        members = [doc for doc in docs if doc[2] == lang]
        trees[lang] = members, *plain_tree([plain_leaf(doc) for doc in members])
    root, language_proofs = plain_tree([subroot for _, subroot, _ in trees.values()])
    for (members, subroot, proofs), above in zip(trees.values(), language_proofs):
        for doc, proof in zip(members, proofs):
            row = got[doc[0]]
            assert (row.leaf, row.subroot, row.root) == (plain_leaf(doc), subroot, root)
            assert row.proof == proof + above
            assert row.verified == (row.folded_root == root) == (not changed(doc[0]) or doc[3] is None)


def test_repeated_missing_and_no_documents(spark):
    leaves = spark.createDataFrame([(1, "en", "a", "a"), (1, "en", "a", "a"), (None, None, "b", None)], "doc_id long, lang string, leaf string, received string")
    rows = check_documents(leaves).collect()
    assert sorted(row.verified for row in rows) == [False, True, True]
    assert {row.root for row in rows} == {digest("b", digest("a", "a"))}
    assert check_documents(leaves.filter("false")).count() == 0
