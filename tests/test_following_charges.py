"""What follows a family charge, and who comes back with one, against loops over the same rows."""

import os
from collections import Counter, defaultdict

import pytest

from cohortlens.plans import reports as R


@pytest.fixture(scope="module")
def charges(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    rows = R.load_prepared(spark, source).filter("OffenseDate is not null").select("Defendant_ID", "Statute", "OffenseDate", "Is_790_07_Any").collect()
    people = defaultdict(list)
    for r in rows:
        people[r.Defendant_ID].append((r.OffenseDate.date(), r.Statute, r.Is_790_07_Any))
    return source, people


def test_next_charges(spark, charges):
    source, people = charges
    members, counts = 0, Counter()
    for events in people.values():
        family = [day for day, _, is_family in events if is_family]
        if family:
            members += 1
            later = [(day, code) for day, code, _ in events if day > min(family) and code is not None]
            counts.update({code for day, code in later if day == min(later)[0]})
    got = {r.Statute: (r.defendants, r.share) for r in R.next_charge_after_family(spark, source).collect()}
    assert got == {code: (n, n / members) for code, n in counts.items()}


def test_repeat_years(spark, charges):
    source, people = charges
    expected = {}
    for person, events in people.items():
        years = Counter(day.year for day, _, is_family in events if is_family)
        if len(years) > 1:
            expected |= {(person, year): (n, len(years)) for year, n in years.items()}
    got = {(r.Defendant_ID, r.offense_year): (r.family_charges, r.years) for r in R.repeat_family_defendants(spark, source).collect()}
    assert got == expected
