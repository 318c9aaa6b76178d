"""Charge histories against a replay of all moments, one after another."""

import datetime
import random

from cohortlens.operators.amendments import AMENDED_FIELDS, apply_state, fold_amendments
from cohortlens.operators.history import version_history
from cohortlens.plans import amendments as A
from frames import rows

CHARGES = "row_id long, extracted_at timestamp, Statute string, ChargeOffenseDescription string, DispositionDate string"
MESSAGES = "amendment_id long, row_id long, amended_at timestamp, action string, Statute string, ChargeOffenseDescription string, DispositionDate string"


def day(n):
    return datetime.datetime(2020, 1, 1) + datetime.timedelta(days=n)


def replay(charge, messages):
    """Versions of one charge: its state after each moment, joined where nothing changes."""
    row_id, extracted, *values = charge
    periods = []
    for moment in sorted({extracted, *(max(m[2], extracted) for m in messages)}):
        state, gone = list(values), False
        for _, _, at, act, *new in sorted(messages, key=lambda m: (m[2], m[0])):
            if at <= moment:
                act = (act or "").strip().upper()
                gone = gone or act == "DELETE"
                if act == "UPDATE":
                    state = [old if value is None else value for old, value in zip(state, new)]
        state = None if gone else state
        if not periods or periods[-1][1] != state:
            periods.append((moment, state))
    ends = [moment for moment, _ in periods[1:]] + [None]
    return [(row_id, i + 1, *state, start, end) for i, ((start, state), end) in enumerate(zip(periods, ends)) if state]


def test_equals_replay_of_all_moments(spark):
    draw = random.Random(4)
    values = [None, "a", "b", "b ", ""]
    charges = [(i, day(draw.randrange(5)), *(draw.choice(values) for _ in AMENDED_FIELDS)) for i in range(120)]
    messages = []
    for i in range(500):
        m = (i, draw.randrange(150), day(draw.randrange(9)), draw.choice(["UPDATE"] * 9 + [" update ", "DELETE", "MOVE", "delete"]), *(draw.choice(values) for _ in AMENDED_FIELDS))
        messages.append(m)
        if i % 9 == 0:
            messages.append((1000 + i, *m[1:]))
    charge_rows, message_rows = spark.createDataFrame(charges, CHARGES), spark.createDataFrame(messages, MESSAGES)
    expected = sorted(version for charge in charges for version in replay(charge, [m for m in messages if m[1] == charge[0]]))
    got = version_history(charge_rows, message_rows)
    assert sorted(map(tuple, got.collect()), key=lambda v: v[:2]) == expected
    current = apply_state(charge_rows, fold_amendments(message_rows)).select("row_id", *AMENDED_FIELDS)
    open_versions = got.filter("valid_to is null").select("row_id", *AMENDED_FIELDS)
    assert sorted(map(str, open_versions.collect())) == sorted(map(str, current.collect()))


def test_reruns_and_later_feeds(spark, sf001, tmp_path):
    """Known messages add nothing, and two feeds one after the other make the same history as one."""
    out = str(tmp_path / "history")
    first = A.charge_version_history(spark, sf001, out).toPandas()
    again = A.charge_version_history(spark, sf001, out).toPandas()
    assert rows(first, first.columns) == rows(again, first.columns)
    assert spark.read.parquet(f"{out}/messages").count() == A.load_amendments(spark, sf001).count()
    parts = str(tmp_path / "parts")
    A.load_amendments(spark, sf001).filter("amendment_id % 2 = 0").write.parquet(f"{parts}/messages")
    later = A.charge_version_history(spark, sf001, parts).toPandas()
    assert rows(first, first.columns) == rows(later, first.columns)
