"""Column expressions against plain-Python statements of the same rules, on random strings."""

import random

from pyspark.sql import functions as F

from cohortlens.constants import WHITESPACE_CHARS
from cohortlens.functions.text import clean_display, collapse_spaces, strip
from cohortlens.operators import officers as off
from cohortlens.plans import reports as R
from frames import rows

ALPHABET = list("abcXYZ/.&W0 ") + list(WHITESPACE_CHARS) + ["é", "ß", "​", "﻿"]


def random_texts(n=400, seed=7):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 70)
        out.append("".join(rng.choice(ALPHABET) for _ in range(k)))
    out += ["POSS. W/O A&B", " W/ x ", "No Description Available", "W/" * 30]
    return out


def python_display(t):
    if t is None or t == "No Description Available":
        return "Unknown"
    t = t.strip()
    for old, new in (("POSS.", "POSSESSION"), ("W/", "WITH"), ("W/O", "WITHOUT"), ("&", "AND")):
        t = t.replace(old, new)
    return t[:47] + "..." if len(t) > 50 else t


def test_strip_matches_python(spark):
    texts = random_texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(strip(F.col("t")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_collapse_matches_python(spark):
    texts = random_texts(seed=11)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(collapse_spaces(F.col("t")).alias("s")).collect()]
    assert got == [" ".join(t.split()) for t in texts]


def test_display_matches_python(spark):
    texts = random_texts(seed=3) + [None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.s for r in df.select(clean_display(F.col("t")).alias("s")).collect()]
    assert got == [python_display(t) for t in texts]


def test_officer_report_equals_family_officer_rows_aggregated(spark, sf001):
    prepared = R.load_prepared(spark, sf001)
    direct = off.officer_activity(prepared)
    via_rows = off.officer_activity(off.family_officer_rows(prepared))
    cols = direct.columns
    assert rows(direct.toPandas(), cols) == rows(via_rows.toPandas(), cols)
