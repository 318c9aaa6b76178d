"""For each pending case, the closed cases with the most similar charges.

Likeness is codes in common divided by codes in either case. It depends on
the code sets alone, so the search runs once per distinct set and not per
case. For a pending set A and a closed case with set B, all that counts is
which codes they share and how large B is: among closed cases that hold a
given part of A, smaller ones are never less alike. So an index keeps, for
every part of every closed set, only the best few cases that hold it, and a
pending set looks up its own parts. A code that most cases share is one entry
like any other, and no task sees all cases that have it.

A set of n codes has 2**n - 1 parts. Sets too large for that are compared
directly with the sets that they share a code with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

LISTED = 10
INDEXED_CODES = 8  # sets up to this size are searched by their parts


def family_cases(prepared: DataFrame) -> DataFrame:
    """Cases with a family charge: CaseNumber, codes (sorted), closing_day (null while pending), days."""
    closing, filed = F.to_date(F.max("DispositionDate")), F.to_date(F.min("FileDate"))
    return (
        prepared.filter(F.col("CaseNumber").isNotNull())
        .groupBy("CaseNumber")
        .agg(
            F.bool_or("Is_790_07_Any").alias("family"),
            F.array_sort(F.collect_set("Statute")).alias("codes"),
            F.when(F.bool_and(F.col("DispositionDate").isNotNull()), closing).alias("closing_day"),
            F.datediff(closing, filed).alias("days"),
        )
        .filter("family")
        .drop("family")
    )


def _parts(codes: str) -> Column:
    """All parts of a sorted set but the empty one, as sorted arrays."""
    return F.expr(f"transform(sequence(1, shiftleft(1, size({codes})) - 1), part -> filter({codes}, (code, i) -> (shiftright(part, i) & 1) = 1))")


def _first(df: DataFrame, group: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``position``; every task drops the rest before the exchange."""
    return df.withColumn("position", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("position") <= n)


def comparable_cases(prepared: DataFrame, listed: int = LISTED, indexed_codes: int = INDEXED_CODES) -> DataFrame:
    """The ``listed`` most similar closed cases of each pending one: CaseNumber, position, similar_case, likeness, days.

    Only cases with a family charge take part. Ties go to the later closing
    day, then to the lesser case number. Cases without a code in common are
    never listed. ``days`` is the closed case's time from filing to closing.
    """
    checkpoint_root(prepared.sparkSession)
    cases = family_cases(prepared).checkpoint()
    pending = cases.filter("closing_day is null").select("CaseNumber", "codes")
    newest = [F.desc("closing_day"), F.asc("similar_case")]
    closed = cases.filter("closing_day is not null").select(F.col("codes").alias("their_codes"), F.col("CaseNumber").alias("similar_case"), "closing_day", "days")
    # Cases with equal codes are equally alike to any other, so the first few of them are enough.
    closed = _first(closed, ["their_codes"], newest, listed).drop("position").checkpoint()
    wanted = pending.select("codes").distinct()
    small, theirs_small = F.size("codes") <= indexed_codes, F.size("their_codes") <= indexed_codes

    parts = closed.filter(theirs_small).withColumn("part", F.explode(_parts("their_codes")))
    index = _first(parts, ["part"], [F.size("their_codes"), *newest], listed).drop("position")
    by_part = wanted.filter(small).withColumn("part", F.explode(_parts("codes"))).join(index, "part").drop("part")

    ours = wanted.select("codes", F.explode("codes").alias("code"))
    theirs = closed.select("their_codes").distinct().withColumn("code", F.explode("their_codes"))
    large = ours.filter(~small).join(theirs, "code").union(ours.filter(small).join(theirs.filter(~theirs_small), "code"))
    by_code = large.select("codes", "their_codes").distinct().join(closed, "their_codes").select(by_part.columns)

    shared = F.size(F.array_intersect("codes", "their_codes"))
    found = by_part.union(by_code).dropDuplicates(["codes", "similar_case"])
    found = found.withColumn("likeness", shared / (F.size("codes") + F.size("their_codes") - shared))
    best = _first(found, ["codes"], [F.desc("likeness"), *newest], listed)
    return pending.join(best, "codes").select("CaseNumber", "position", "similar_case", "likeness", "days")
