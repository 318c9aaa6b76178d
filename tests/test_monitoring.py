"""Nowcast and drift against plain loops over months. All rows are made up."""

import datetime
import random
from collections import Counter

import pytest

from cohortlens.constants import DEFAULT_SELECTION
from cohortlens.operators.monitoring import extract_drift, family_nowcast


def month(n):
    return datetime.date(2020 + n // 12, n % 12 + 1, 1)


def test_nowcast_equals_loop(spark):
    draw = random.Random(5)
    rows, charges = [], []
    for i in range(300):
        offence, delay = draw.choice([0, 1, 2, 5, 8, 9, 15]), draw.choice([-1, 0, 0, 1, 1, 2, 4])
        exported = min(max(offence + delay, 0), 11)
        code = draw.choice([DEFAULT_SELECTION, f" {DEFAULT_SELECTION}", "812.1"])
        copies = draw.choice([1, 1, 2])
        for copy in range(copies):
            moment = datetime.datetime.combine(month(exported + copy), datetime.time(3)) + datetime.timedelta(days=20)
            rows.append((len(rows), f"P{i}", "1/1/1990", code, f"{month(offence):%m}/15/{month(offence):%Y}", moment))
        if code != "812.1":
            charges.append((offence, exported))
    last = max(r[-1] for r in rows)
    last = (last.year - 2020) * 12 + last.month - 1
    charges = [(m, max(e - m, 0)) for m, e in charges if m <= last]
    expected = {}
    for m in {m for m, _ in charges}:
        known = value = sum(other == m for other, _ in charges)
        for a in range(last - m + 1, last - min(m for m, _ in charges) + 1):
            old = [d for other, d in charges if last - other >= a]
            before = sum(d <= a - 1 for d in old)
            value *= sum(d <= a for d in old) / before if before else 1
        expected[month(m)] = known, value
    frame = spark.createDataFrame(rows, "row_id long, Defendant string, DOB string, Statute string, OffenseDate string, extracted_at timestamp")
    got = {r.offense_month: (r.known, r.expected) for r in family_nowcast(frame).collect()}
    assert got.keys() == expected.keys()
    assert all(got[m] == pytest.approx(expected[m]) for m in expected)


def test_drift_equals_loop(spark):
    draw = random.Random(6)
    rows = [(draw.choice(["a", "A", "b ", None, "c" if n > 2 else "a"]), datetime.datetime.combine(month(n), datetime.time(1))) for n in (0, 1, 3, 4) for _ in range(30)]
    rows += [("a", datetime.datetime(2021, 1, 31, 23)), ("new", datetime.datetime(2021, 2, 1))]
    months = sorted({(moment.year, moment.month) for _, moment in rows})
    expected = {}
    for year, number in months[1:]:
        now = Counter(v for v, t in rows if (t.year, t.month) == (year, number))
        before = Counter(v for v, t in rows if (t.year, t.month) < (year, number))
        drift = sum(abs(now[v] / now.total() - before[v] / before.total()) for v in now | before) / 2
        expected[datetime.date(year, number, 1)] = now.total(), drift, sum(n for v, n in now.items() if v not in before)
    got = {r.export_month: (r.rows, r.drift, r.new_value_rows) for r in extract_drift(spark.createDataFrame(rows, "Gender string, extracted_at timestamp"), ("Gender",)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[m] == pytest.approx(expected[m]) for m in expected)
