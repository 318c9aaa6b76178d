"""Document fingerprints from closed syncmers.

A text is a row of words, and every run of five words is a candidate anchor.
It becomes one if, among the word pairs inside it, the pair with the smallest
hash is the first or the last. That depends on the five words alone: a passage
has the same anchors wherever it stands, so copies can be matched by position
after anything around them has changed. About half of all runs are anchors,
and there is never a long stretch without one: only a text of up to six words
can have none, and then all its words together are its anchor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.ranking import positions

RUN_WORDS = 5
PAIR_WORDS = 2
SHORT_TEXT_WORDS = 2 * (RUN_WORDS - PAIR_WORDS)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _stripped(text: Column) -> Column:
    """The text without the white space around it, line breaks and tabs included."""
    return F.btrim(text, F.lit(" \t\n\v\f\r"))


def _anchors(text: Column, build: Callable[[Column, Column], Column]) -> Column:
    """Apply ``build(place, hash)`` to every anchor; a text in which no run is chosen has one at 0, the hash of all its words."""

    def places(pairs: Column) -> Column:
        last = RUN_WORDS - PAIR_WORDS

        def closed(place: Column) -> Column:
            first, final = F.get(pairs, place), F.get(pairs, place + last)
            within = F.least(*[F.get(pairs, place + i) for i in range(1, last)])
            return F.least(first, final) <= within

        return F.filter(F.sequence(F.lit(0), F.size(pairs) - 1 - last), closed)

    def of_words(words: Column) -> Column:
        pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)), lambda a, b: F.hash(a, b))
        chosen = bind(pairs, places)
        runs = F.when(F.size(words) >= RUN_WORDS, F.transform(chosen, lambda place: build(place, _run_hash(words, place, RUN_WORDS))))
        whole = F.array(build(F.lit(0), _run_hash(words, F.lit(0), SHORT_TEXT_WORDS)))
        return bind(runs, lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    words = F.transform(F.split(_stripped(F.lower(text)), r"\s+"), lambda word: F.hash(word))
    return bind(words, of_words)


def _run_hash(words: Column, place: Column, length: int) -> Column:
    return F.hash(*[F.get(words, place + i) for i in range(length)])


def positional_anchors(text: Column) -> Column:
    """Anchors of a text in order, each with the number of its first word (from 0) and the hash of its five words."""

    def build(place: Column, anchor: Column) -> Column:
        return F.struct(place.alias("word"), anchor.alias("anchor"))

    return F.when(_stripped(text) != "", _anchors(text, build)).otherwise(F.array().cast("array<struct<word:int,anchor:int>>"))


def anchor_set(text: Column) -> Column:
    """The distinct anchor hashes of a text, sorted; none for a null, empty or blank text."""
    return F.when(_stripped(text) != "", F.array_sort(F.array_distinct(_anchors(text, lambda place, anchor: anchor)))).otherwise(F.array().cast("array<int>"))


def fingerprint(anchors: Column) -> Column:
    """An anchor set as text, eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.right(F.concat(F.lit("0000000"), F.hex(a)), F.lit(8))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two sets have in common, from 0 to 1; two empty sets are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add to every document the text of the next one in descending order of doc_id, after the last that of the first.

    Takes ``doc_id`` and ``text``; returns them with ``next_text``. Null
    texts count as empty, rows without a doc_id are left out, and of several
    texts with one doc_id the last in order counts. The neighbours are found
    on the ids alone; the texts move once to their own and once to their
    neighbour's place.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id is not null").distinct()
    placed = positions(ids, [F.desc("doc_id")]).checkpoint()
    last = placed.agg(F.max("position")).first()[0] or 0
    before = placed.select(F.col("doc_id").alias("reader"), F.when(F.col("position") == last, 1).otherwise(F.col("position") + 1).alias("position"))
    readers = placed.join(before, "position").select("doc_id", "reader")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.filter("doc_id is not null").groupBy("doc_id").agg(F.max("text").alias("text"))
    lent = texts.join(readers, "doc_id").select(F.col("reader").alias("doc_id"), F.col("text").alias("next_text"))
    return texts.join(lent, "doc_id")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table, and how they fare when half of each text is replaced.

    The second half of every text gives way to the start of the next
    document. ``near_edited`` and ``near_next`` say how like its fingerprint
    is to that of the edited text and of the next document.
    """
    docs = with_next_text(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = docs.select("doc_id", n_chars.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    rows = rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        anchor_set(F.col("text")).alias("own"),
        anchor_set(F.col("edited")).alias("changed"),
        anchor_set(F.col("next_text")).alias("other"),
    )
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
