"""Frequent code sets and sequences against enumeration of all of them."""

import datetime
import itertools
import math
import random
from collections import Counter

import pytest

from cohortlens.operators.patterns import frequent_code_sequences, frequent_code_sets, people_needed
from cohortlens.session import checkpoint_root

SCHEMA = "Defendant_ID string, Statute string, OffenseDate timestamp"


@pytest.fixture(scope="module")
def charges():
    """Rows of 40 people with up to ten charges, some repeated, without a code or without a date."""
    draw = random.Random(2)
    rows = []
    for person in range(40):
        for _ in range(draw.randrange(10)):
            code = draw.choice(["a", "a ", "b", "c", "é", "A", None])
            moment = datetime.datetime(2020, 1, 1 + draw.randrange(5), draw.randrange(24))
            rows += [(f"p{person}", code, None if draw.random() < 0.1 else moment)] * draw.choice([1, 1, 2])
    return rows


def test_sets_equal_enumeration(spark, charges):
    checkpoint_root(spark)
    held = {}
    for person, code, _ in charges:
        if code:
            held.setdefault(person, set()).add(code)
    people = len(held)
    count = Counter(subset for codes in held.values() for n in range(1, 7) for subset in itertools.combinations(sorted(codes), n))
    for share in ("0.05", "0.2"):
        expected = {
            " + ".join(s): (len(s), n, n / people / math.prod(count[(c,)] / people for c in s)) for s, n in count.items() if len(s) > 1 and n >= float(share) * people
        }
        got = {r.statutes: (r.size, r.defendants, r.lift) for r in frequent_code_sets(spark.createDataFrame(charges, SCHEMA), share).collect()}
        assert got.keys() == expected.keys()
        assert all(got[s] == pytest.approx(expected[s]) for s in expected)


def follows(days, sequence):
    at = 0
    for day in sorted(days):
        if at < len(sequence) and sequence[at] in days[day]:
            at += 1
    return at == len(sequence)


def test_sequences_equal_enumeration(spark, charges):
    checkpoint_root(spark)
    lives = {}
    for person, code, moment in charges:
        if code and moment:
            lives.setdefault(person, {}).setdefault(moment.date(), set()).add(code)
    counts = {s: sum(follows(days, s) for days in lives.values()) for n in range(1, 6) for s in itertools.product(["a", "a ", "b", "c", "é", "A"], repeat=n)}
    expected = {" > ".join(s): (len(s), n, n / counts[s[:-1]]) for s, n in counts.items() if len(s) > 1 and n >= 3}
    got = {r.sequence: (r.length, r.defendants, r.next_share) for r in frequent_code_sequences(spark.createDataFrame(charges, SCHEMA)).collect()}
    assert got == expected


def test_no_people(spark):
    checkpoint_root(spark)
    nobody = spark.createDataFrame([("p", None, None)], SCHEMA)
    assert frequent_code_sets(nobody).count() == frequent_code_sequences(nobody).count() == 0


def test_a_share_met_exactly_is_enough():
    assert people_needed(700, "0.01") == 7
    assert people_needed(701, "0.01") == 8
    assert people_needed(100, "0.005", at_least=3) == 3
