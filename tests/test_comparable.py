"""Comparable closed cases against a comparison of all pairs."""

import datetime
import random

import pytest

from cohortlens.operators.comparable import comparable_cases

SCHEMA = "CaseNumber string, Statute string, Is_790_07_Any boolean, FileDate timestamp, DispositionDate timestamp"


def day(n):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


@pytest.mark.parametrize("indexed_codes", [8, 2])
def test_equals_all_pairs(spark, indexed_codes):
    """With an index of sets of two codes at most, most cases take the direct way."""
    draw = random.Random(6)
    rows = []
    for case in range(160):
        family = draw.random() < 0.9
        closed = draw.random() < 0.6
        for i in range(draw.choice([1, 1, 2, 3, 4, 6])):
            done = day(draw.randrange(10, 14)) if closed or draw.random() < 0.3 else None
            code = "f" if family and i == 0 else draw.choice(["g", "h", "i", "j", "k", None])
            rows += [(f"c{case}", code, family and i == 0, draw.choice([None, day(draw.randrange(5))]), done)] * draw.choice([1, 2])
    rows.append((None, "f", True, day(1), day(2)))

    cases = {}
    for case, code, family, filed, done in rows:
        if case:
            cases.setdefault(case, []).append((code, family, filed, done))
    facts = {}
    for case, charges in cases.items():
        if any(family for _, family, _, _ in charges):
            filed = [f for _, _, f, _ in charges if f]
            done = [d for *_, d in charges]
            closing = None if None in done else max(done)
            facts[case] = {c for c, *_ in charges if c}, closing, (closing - min(filed)).days if closing and filed else None
    expected = set()
    for case, (codes, closing, _) in facts.items():
        if closing is None:
            others = [(len(codes & theirs) / len(codes | theirs), end, other, days) for other, (theirs, end, days) in facts.items() if end and codes & theirs]
            others.sort(key=lambda x: (-x[0], -x[1].timestamp(), x[2]))
            expected |= {(case, i + 1, other, likeness, days) for i, (likeness, _, other, days) in enumerate(others[:10])}
    assert set(map(tuple, comparable_cases(spark.createDataFrame(rows, SCHEMA), indexed_codes=indexed_codes).collect())) == expected
