"""Byte-level encoding against the tiktoken library, and exact round trips."""

import base64
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from cohortlens.llm.byte_bpe import SPLIT_PATTERN, ByteEncoder, byte_encoded_digests, encode_bytes, rank_file
from cohortlens.llm.rank_queue import Ranks, merge
from cohortlens.llm.recent import Recent
from corpora import documents, odd_texts

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

# Texts made up to meet special tokens, endings, control characters, rare scripts and very long pieces.
HARD = ["a<|endoftext|>b", "it's I'LL  don't\n\n x", "a\x1cb c\x85d e", "ΟΔΟΣ ½² १२३ 👩‍👩‍👧", "ab" * 30_000, " " * 5000 + "a", "́ ́", "\0"]


@pytest.fixture(scope="module")
def library():
    lines = (line.split() for line in rank_file().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_library(spark, library):
    texts = odd_texts() + HARD + HARD[:2]
    rows = encode_bytes(documents(spark, texts), rank_file()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_digests(spark, library, tmp_path):
    import hashlib

    texts = odd_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in byte_encoded_digests(spark, str(tmp_path)).collect():
        ids = library.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark):
    empty = documents(spark, ["x"]).filter(F.lit(False))
    assert encode_bytes(empty, rank_file()).count() == 0


def test_random_pieces_equal_library(library):
    encoder = ByteEncoder(rank_file())
    draw = random.Random(5)
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(600))) for letters in ("ab", "aab cd'é1\n", "the ing") for _ in range(60)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert memoryview(ids).cast("i").tolist() == library.encode_ordinary(text)


def plain_merge(piece, tokens):
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while True:
        ranks = [(tokens[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in tokens]
        if not ranks:
            return [tokens[part] for part in parts]
        i = min(ranks)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_pairs_that_rank_before_their_parts():
    """Random vocabularies, unlike trained ones, often rank a long token before the tokens inside it."""
    draw = random.Random(1)
    for _ in range(200):
        longer = {bytes(draw.choice(b"abc") for _ in range(draw.randrange(2, 6))) for _ in range(40)}
        tokens = {bytes([byte]): byte for byte in range(256)}
        tokens |= {token: 256 + rank for rank, token in enumerate(draw.sample(sorted(longer), len(longer)))}
        pieces = [bytes(draw.choice(b"abc") for _ in range(draw.randrange(12))) for _ in range(5)]
        assert merge(pieces, Ranks(tokens)) == [plain_merge(piece, tokens) for piece in pieces]


def test_words_in_use_stay_known():
    made = []
    recent = Recent(lambda words: [made.append(word) or word.upper() for word in words], limit=10)
    for i in range(100):
        assert recent.results({"often", f"once{i}"})["often"] == "OFTEN"
    assert made.count("often") == 1
    assert len(recent._young) + len(recent._old) <= 22
