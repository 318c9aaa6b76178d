"""Release, disparity, survival and code repair against plain Python on random small tables."""

import datetime
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.constants import FAMILY_CODE
from cohortlens.operators.disparity import family_disparity
from cohortlens.operators.release import public_charges
from cohortlens.operators.repair import repair_codes
from cohortlens.operators.survival import disposition_survival
from cohortlens.plans import studies

TRAITS = "Lead_Agency string, Race_Display string, Gender_Display string, Age_Group string"


def day(n):
    return datetime.datetime(2020, 1, 1, n % 24) + datetime.timedelta(days=n)


def test_release_equals_stages(spark):
    draw = random.Random(1)
    people = {f"p{i}": (draw.choice("ABCDE"), draw.choice("xxy"), draw.choice("MFFU"), draw.choice("123")) for i in range(70)}
    rows = [(*(traits if draw.random() < 0.8 else draw.choice(list(people.values()))), person, draw.choice(["a", "b", None])) for person, traits in people.items() for _ in range(draw.randrange(1, 4))]
    left, expected = rows, Counter()
    for hidden in ((), (0,), (0, 3), (0, 3, 2), (0, 3, 2, 1)):
        def shown(row):
            return tuple("*" if i in hidden else row[i] for i in range(4))
        groups = defaultdict(set)
        for row in left:
            groups[shown(row)].add(row[4])
        expected.update((*shown(row), row[5]) for row in left if len(groups[shown(row)]) >= 5)
        left = [row for row in left if len(groups[shown(row)]) < 5]
    got = public_charges(spark.createDataFrame(rows, f"{TRAITS}, Defendant_ID string, Statute string"))
    assert Counter(map(tuple, got.collect())) == expected
    assert public_charges(spark.createDataFrame(rows[:2], f"{TRAITS}, Defendant_ID string, Statute string")).count() == 0


def test_written_release_shows_nothing_else(spark, sf001, tmp_path):
    out = str(tmp_path / "public")
    studies.public_charge_release(spark, sf001, out)
    stored = spark.read.parquet(out).drop("version")
    assert stored.columns == ["Lead_Agency", "Race_Display", "Gender_Display", "Age_Group", "Statute"]
    assert stored.count() > 0


def test_disparity_equals_loop_over_strata(spark):
    draw = random.Random(2)
    rows = [
        (i, f"p{draw.randrange(60)}", draw.choice([None, *"123456"]), draw.choice("WWB"), draw.choice("AB"), draw.choice("MF"), draw.choice("12"), draw.random() < 0.3)
        for i in range(400)
    ]
    units = {}
    for i, person, case, race, agency, gender, age, family in rows:
        if case:
            first, hit = units.get((person, case), ((race, (agency, gender, age)), False))
            units[person, case] = first, hit or family
    expected = {}
    for race in "WB":
        mine = [(stratum, hit) for (r, stratum), hit in units.values() if r == race]
        hits, awaited, variance = sum(hit for _, hit in mine), 0.0, 0.0
        for stratum in {s for s, _ in mine}:
            members = [hit for (_, s), hit in units.values() if s == stratum]
            k, n, h = sum(s == stratum for s, _ in mine), len(members), sum(members)
            awaited += k * h / n
            variance += k * (n - k) * h * (n - h) / (n * n * (n - 1)) if n > 1 else 0
        expected[race] = (len(mine), hits, awaited, hits / awaited, (hits - awaited) / math.sqrt(variance))
    schema = "row_id long, Defendant_ID string, CaseNumber string, Race_Display string, Lead_Agency string, Gender_Display string, Age_Group string, Is_790_07_Any boolean"
    got = {row[0]: tuple(row)[1:] for row in family_disparity(spark.createDataFrame(rows, schema)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[race] == pytest.approx(expected[race]) for race in got)
    assert sum(row[1] for row in got.values()) == pytest.approx(sum(row[2] for row in got.values()))


def test_survival_equals_textbook_loop(spark):
    draw = random.Random(3)
    rows = [(draw.choice(["a", "b", "c", None]), draw.choice([None, *map(day, range(9))]), draw.choice([None, None, *map(day, range(4, 30))]), day(draw.randrange(40))) for _ in range(300)]
    rows += [("all closed", day(0), day(n), day(0)) for n in (1, 1, 2, 5)]
    today = max(row[3] for row in rows).date()
    lasted = defaultdict(list)
    for code, filed, done, _ in rows:
        if code and filed:
            days = ((done.date() if done else today) - filed.date()).days
            if days >= 0:
                lasted[code].append((days, done is not None))
    expected = {}
    for code, charges in lasted.items():
        still = 1.0
        for days in sorted({d for d, done in charges if done}):
            at_risk, closed = sum(d >= days for d, _ in charges), charges.count((days, True))
            still *= 1 - closed / at_risk
            expected[code, days] = at_risk, closed, still
    frame = spark.createDataFrame(rows, "Statute string, FileDate timestamp, DispositionDate timestamp, extracted_at timestamp")
    got = {(r.Statute, r.days): (r.at_risk, r.closed, r.still_open) for r in disposition_survival(frame).collect()}
    assert got.keys() == expected.keys()
    assert all(got[key] == pytest.approx(expected[key]) for key in expected)
    assert got["all closed", 1][2] == pytest.approx(0.5)


def test_repaired_codes(spark):
    catalog = ["893.13(6)(B)", "12.A", "12.a", "5.5", f"{FAMILY_CODE}(2)"]
    codes = ["893.13(6)(b)", "893-13 (6) (B)", "893.13(6)(B)1", "12.A", "12-a", "5.5", "5-5", "5.55", None, f"{FAMILY_CODE} (2)"]

    def plain(code):
        return re.sub(r"\s", "", code).upper().replace("-", ".")

    def repaired(code):
        meant = [c for c in catalog if plain(c) == plain(code)] if code else []
        return meant[0] if len(meant) == 1 and code not in catalog else code

    rows = spark.createDataFrame([(i, code, False) for i, code in enumerate(codes)], "row_id long, Statute string, Is_790_07_Any boolean")
    listed = spark.createDataFrame([(code,) for code in catalog], "Statute string")
    once = repair_codes(rows, listed)
    got = {row.row_id: row for row in once.collect()}
    for i, code in enumerate(codes):
        assert (got[i].repaired_statute, got[i].was_repaired) == (repaired(code), repaired(code) != code)
        assert got[i].Is_790_07_Any == (repaired(code) or "").startswith(f"{FAMILY_CODE}(")
    again = repair_codes(once.select("row_id", once.repaired_statute.alias("Statute"), "Is_790_07_Any"), listed)
    assert again.filter("was_repaired").count() == 0


def test_charges_of_one_code_are_repaired_where_they_are_read(spark):
    rows = spark.range(0, 400, numPartitions=4).selectExpr("id as row_id", "'5-5' as Statute", "false as Is_790_07_Any")
    catalog = spark.createDataFrame([("5.5",), ("6.6",)], "Statute string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        got = repair_codes(rows, catalog).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(name, before)
    assert {row.repaired_statute for row in got} == {"5.5"}
    assert sorted(Counter(row.task for row in got).values()) == [100] * 4
