"""Byte-level BPE encoding and decoding of whole texts with a ready rank file.

A pattern cuts a text into pieces, and no merge crosses a cut. Every piece is
merged by its bytes (see ``rank_queue``), however long it is; the pieces met
lately are kept with their ids. Decoding returns the text's bytes exactly.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import map_rows
from cohortlens.llm.rank_queue import Ranks, merge
from cohortlens.llm.recent import Recent

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Where the ranks expect a text to be cut: endings, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 250_000
LONGEST_KEPT = 100  # characters of a piece whose ids are worth keeping


def rank_file(path: str | None = None) -> bytes:
    """Content of the rank file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


class ByteEncoder:
    """Encodes texts to ids, given as little-endian 32-bit integers, and decodes them to bytes."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in ranks.splitlines() if line)
        tokens = {base64.b64decode(token): int(rank) for token, rank in lines}
        absent = [byte for byte in range(256) if bytes([byte]) not in tokens]
        if absent:
            raise ValueError(f"the rank file has no token for {len(absent)} of the 256 bytes")
        self._ranks = Ranks(tokens)
        self._tokens = {rank: token for token, rank in tokens.items()}
        self._pattern = regex.compile(pattern)
        self._kept = Recent(self._merge, KEPT_PIECES)

    def _merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece; one that is a token whole has that id."""
        known = self._ranks.tokens
        raw = [piece.encode() for piece in pieces]
        merged = iter(merge([piece for piece in raw if piece not in known], self._ranks))
        return [np.asarray([known[piece]] if piece in known else next(merged), "<i4").tobytes() for piece in raw]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; a null text is empty."""
        split = [self._pattern.findall(text or "") for text in texts]
        met = set().union(*split)
        long = [piece for piece in met if len(piece) > LONGEST_KEPT]
        ids = self._kept.results(met.difference(long))
        if not long:
            return [b"".join(map(ids.__getitem__, pieces)) for pieces in split]
        once = dict(zip(long, self._merge(long)))  # long pieces hardly ever come back, and would fill the memory
        return [b"".join([ids[piece] if piece in ids else once[piece] for piece in pieces]) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<i4").tolist()))


@lru_cache(maxsize=2)
def shared_encoder(ranks: bytes) -> ByteEncoder:
    """The process's encoder, which keeps the pieces it has met from one task to the next."""
    return ByteEncoder(ranks)


def encode_bytes(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text, then decode its ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns, for
    every row, repeated ones too, ``doc_id``, ``ids`` (array of int) and
    ``decoded`` (binary: the text in UTF-8). A null text is empty: no ids,
    no bytes. Texts that look like special tokens are ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = shared_encoder(sent.value)
        ids = encoder.encode(batch.column("text").to_pylist())
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        decoded = pa.array([encoder.decode(i) for i in ids], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, decoded], ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_rows(texts, work, "doc_id long, ids array<int>, decoded binary")


def byte_encoded_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for the whole ``documents`` table."""
    encoded = encode_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
