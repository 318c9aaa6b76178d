"""Byte-pair encoding of whole texts with a ready vocabulary, and decoding.

Encoding never crosses white space, so a text is a row of independent words.
The words that the corpus uses most are encoded once, compiled into a
lexicon (see ``lexicon``) and sent to every worker; all others are merged by
the vocabulary's own rules when first met. The result equals encoding each
text as a whole.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.frames import map_rows
from cohortlens.llm.lexicon import Lexicon, compile_lexicon
from cohortlens.llm.recent import Recent

VOCABULARY_FILE = "word_bpe_49k.json"
LEXICON_WORDS = 50_000
CACHED_WORDS = 120_000

# What the vocabulary's rules take for white space. Python's str.split() splits at four control characters more.
_SPACE = regex.compile(r"[\t-\r \x85\p{Z}]+")
_SEPARATORS = regex.compile("[\x1c-\x1f]")
# How the vocabulary's rules cut a normalised word before merging.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+|[\x1c-\x1f]+")


def _byte_names() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in prints]
    return [chr(byte) if byte in prints else chr(256 + others.index(byte)) for byte in range(256)]


_BYTE_NAMES = _byte_names()


def vocabulary(path: str | None = None) -> str:
    """Content of the vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Encodes texts to ids, given as little-endian unsigned 32-bit integers, and decodes them."""

    def __init__(self, vocabulary_json: str, lexicon_block: bytes | None = None):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lexicon = Lexicon(lexicon_block) if lexicon_block else None
        names = {i: name for name, i in self._tokenizer.get_vocab(with_added_tokens=True).items()}
        self._names = [names.get(i, "") for i in range(max(names) + 1)]
        added = self._tokenizer.get_added_tokens_decoder()
        self._special = regex.compile("|".join(regex.escape(token.content) for token in added.values())) if added else None
        self._words = Recent(self._merge_words, CACHED_WORDS)
        self._parts = Recent(self._merge_parts, CACHED_WORDS)

    def merge(self, text: str) -> list[int]:
        """Ids of a text by the vocabulary's own rules, special tokens included."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _merge_parts(self, parts: list[str]) -> list[bytes]:
        tokenize = self._tokenizer.model.tokenize
        names = ("".join([_BYTE_NAMES[byte] for byte in part.encode()]) for part in parts)
        return [array("I", [token.id for token in tokenize(name)]).tobytes() for name in names]

    def _merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of words: from the lexicon if it has them, else by the vocabulary's rules."""
        found = self._lexicon.find(words) if self._lexicon else [None] * len(words)
        split = []
        for word, ids in zip(words, found):
            if ids is None and not word.isascii():
                # Letters change case one by one, whatever stands around them.
                word = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3")
            if ids is not None:
                split.append([])
            else:
                split.append([word.lower()] if word.isascii() and word.isalpha() else _PARTS.findall(word.lower()))
        met = self._parts.results(set().union(*split))
        return [b"".join([met[part] for part in parts]) if ids is None else ids for parts, ids in zip(split, found)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a null text is empty."""
        out: list[bytes | None] = []
        split: list[list[str]] = []
        for text in texts:
            if text and self._special and self._special.search(text):
                # A special token may stand inside a word or join two, so the text goes through the rules whole.
                out.append(array("I", self.merge(text)).tobytes())
                text = None
            else:
                out.append(None)
            split.append([] if not text else _SPACE.split(text) if _SEPARATORS.search(text) else text.split())
        met = self._words.results(set().union(*split))
        return [b"".join(map(met.__getitem__, words)) if whole is None else whole for whole, words in zip(out, split)]

    def decode(self, ids: bytes) -> str:
        """Text of the ids: the names of their tokens, one space between them."""
        return " ".join(map(self._names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def shared_encoder(vocabulary_json: str, lexicon_block: bytes | None = None) -> Encoder:
    """The process's encoder, which keeps the words it has met from one task to the next."""
    return Encoder(vocabulary_json, lexicon_block)


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """The words that all texts together use most, at most ``limit`` of them.

    A histogram of the counts, on a scale of a few hundred steps, says from
    which count on there are few enough; only those words leave the cluster.
    """
    words = docs.select(F.explode(F.split("text", r"\s+")).alias("word")).filter("word != ''")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("step", F.floor(F.log2("n") * 16))
    steps = counts.groupBy("step").agg(F.count(F.lit(1)).alias("words"))
    above = steps.withColumn("words", F.sum("words").over(Window.orderBy(F.desc("step"))))
    least = above.filter(F.col("words") <= limit).agg(F.min("step").alias("least"))
    return [row.word for row in counts.join(F.broadcast(least), F.col("step") >= F.col("least")).select("word").collect()]


def build_lexicon(docs: DataFrame, vocabulary_json: str, limit: int = LEXICON_WORDS) -> bytes:
    """Compile the most frequent words of ``docs`` with their ids; ``limit`` bounds its size."""
    encoder = Encoder(vocabulary_json)
    words = frequent_words(docs, limit)
    return compile_lexicon({word: encoder.merge(word) for word in words})


def encode_documents(docs: DataFrame, vocabulary_json: str, lexicon_block: bytes | None = None) -> DataFrame:
    """Encode every whole text, then decode its ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, for
    every row, ``doc_id``, ``ids`` (binary: little-endian unsigned 32-bit
    integers) and ``decoded``. A null text is empty: no ids, empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary_json, lexicon_block))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = shared_encoder(*sent.value)
        ids = encoder.encode(batch.column("text").to_pylist())
        decoded = [encoder.decode(i) for i in ids]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return map_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), work, "doc_id long, ids binary, decoded string")


def encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = vocabulary()
    encoded = encode_documents(docs, rules, build_lexicon(docs, rules))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
