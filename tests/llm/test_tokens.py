"""Encoding and packing against the tokenizers library, and exact round trips."""

import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm.bpe import build_lexicon, encode_documents, frequent_words, vocabulary
from cohortlens.llm.lexicon import Lexicon, compile_lexicon
from cohortlens.llm.packing import fill_rest, pack_documents, plan_sequences, round_patterns, solve_patterns
from corpora import documents, odd_texts

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

# Texts made up to meet special tokens, control characters and letters that change case unusually.
HARD = ["a<|endoftext|>b <|startoftext|>", "a\x1cb c\x85d", "ΟΔΟΣ İstanbul ½² it's 'S don't 'll", "á ́b", "<|endoftext"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(vocabulary())


def test_encoding_equals_library(spark, library):
    texts = odd_texts() + HARD
    docs = documents(spark, texts)
    for block in (None, build_lexicon(docs, vocabulary(), limit=50)):
        for row in encode_documents(docs, vocabulary(), block).collect():
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_holds_its_words_only():
    words = {"".join(w): [i, i + 1][: i % 3] for i, w in enumerate(itertools.product("abé", repeat=4))} | {"ab": [7], "": [8]}
    lexicon = Lexicon(compile_lexicon(words))
    assert lexicon.find(list(words)) == [np.asarray(ids, "<u4").tobytes() for ids in words.values()]
    assert lexicon.find(["a", "abab" + "a", "zz"]) == [None] * 3
    assert Lexicon(compile_lexicon({})).find(["a", ""]) == [None] * 2


def test_frequent_words_are_bounded(spark):
    texts = [f"often sometimes{i % 4} once{i}" for i in range(40)]
    assert sorted(frequent_words(documents(spark, texts), 5)) == ["often", *(f"sometimes{i}" for i in range(4))]
    assert frequent_words(documents(spark, texts), 4) == ["often"]


def test_packing_keeps_every_token_once(spark, library):
    texts = odd_texts() + HARD
    rows = pack_documents(documents(spark, texts), vocabulary()).collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in pieces] == [(i, i * 2048) for i in range(-(-len(ids) // 2048))]
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in pieces]
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert pack_documents(documents(spark, []), vocabulary()).count() == 0


@pytest.mark.parametrize("documents_in", [20_000, 250_000])
def test_plan_is_near_the_lower_bound(documents_in):
    lengths = np.clip(np.exp(np.random.default_rng(0).normal(6.3, 1.1, documents_in)), 1, 2048).astype(int)
    sizes, counts = np.unique(lengths, return_counts=True)
    plan = plan_sequences(dict(zip(sizes.tolist(), counts.tolist())))
    held = np.zeros(2049, int)
    for pattern, times in plan:
        assert sum(size * n for size, n in pattern.items()) <= 2048
        for size, n in pattern.items():
            held[size] += n * times
    assert held[sizes].tolist() == counts.tolist()
    assert sum(times for _, times in plan) <= 1.005 * lengths.sum() / 2048


def test_program_plans_most_sequences():
    """What is left for greedy filling is a small part."""
    lengths = np.exp(np.random.default_rng(1).normal(6.3, 1.1, 250_000)).astype(int)
    left = np.bincount(lengths[(lengths > 0) & (lengths < 2048)], minlength=2049)
    solved = sum(times for _, times in round_patterns(solve_patterns(left), left))
    assert sum(times for _, times in fill_rest(left)) <= 0.1 * solved
