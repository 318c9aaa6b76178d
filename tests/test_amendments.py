"""Correction merge against a literal replay of each row's messages, and its invariants."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION, NULL_TOKENS
from cohortlens.operators import amendments as am
from cohortlens.plans import amendments as A
from cohortlens.plans.reports import load_prepared
from cohortlens.plans.tables import read_table
from frames import assert_same_rows, rows


def replay(charges: pd.DataFrame, msgs: pd.DataFrame) -> pd.DataFrame:
    """Brute force: apply every usable message in (amended_at, amendment_id) order, one at a time."""
    current = {r.row_id: {"Statute": r.Statute, "ChargeOffenseDescription": r.ChargeOffenseDescription,
                          "DispositionDate": r.DispositionDate, "last_amended_at": None}
               for r in charges.itertuples()}
    deleted = set()
    msgs = msgs.assign(act=msgs.action.fillna("").str.strip().str.upper()).sort_values(["amended_at", "amendment_id"])
    for m in msgs.itertuples():
        if m.row_id not in current or m.act not in ("UPDATE", "DELETE"):
            continue
        if m.act == "DELETE":
            deleted.add(m.row_id)
            continue
        row = current[m.row_id]
        carried = False
        for f in ("Statute", "ChargeOffenseDescription", "DispositionDate"):
            v = getattr(m, f)
            if v is not None and not (isinstance(v, float) and pd.isna(v)):
                row[f] = v
                carried = True
        if carried:
            row["last_amended_at"] = m.amended_at
    out = [(k, v["Statute"], v["ChargeOffenseDescription"], v["DispositionDate"], v["last_amended_at"])
           for k, v in current.items() if k not in deleted]
    return pd.DataFrame(out, columns=["row_id", "Statute", "ChargeOffenseDescription", "DispositionDate", "last_amended_at"])


@pytest.fixture(scope="module")
def source(sf001):
    return sf001


def test_apply_matches_replay(spark, source, tmp_path):
    got = A.apply_charge_amendments(spark, source, out=str(tmp_path / "state"))
    charges = A.raw_charges(spark, source).select("row_id", "Statute", "ChargeOffenseDescription", "DispositionDate").toPandas()
    msgs = A.load_amendments(spark, source).toPandas()
    expected = replay(charges, msgs)
    cols = list(expected.columns)
    assert rows(got.toPandas(), cols) == rows(expected, cols)


def test_rerun_changes_nothing(spark, source, tmp_path):
    first = A.apply_charge_amendments(spark, source, out=str(tmp_path / "state")).toPandas()
    second = A.apply_charge_amendments(spark, source, out=str(tmp_path / "state")).toPandas()
    cols = list(first.columns)
    assert rows(first, cols) == rows(second, cols)


def test_fold_is_order_and_batch_independent(spark, source):
    msgs = A.load_amendments(spark, source)
    whole = am.fold_amendments(msgs)
    a = msgs.filter(F.col("amendment_id") % 3 == 0)
    b = msgs.filter(F.col("amendment_id") % 3 != 0)
    pieces = am.merge_states(am.fold_amendments(b), am.fold_amendments(a), am.fold_amendments(a))
    cols = list(am.STATE_COLUMNS)
    assert rows(whole.select(cols).toPandas(), cols) == rows(pieces.select(cols).toPandas(), cols)


def test_quarantine_reasons(spark, source, tmp_path):
    q = A.amendment_quarantine(spark, source, out=str(tmp_path / "q")).toPandas()
    msgs = A.load_amendments(spark, source).toPandas()
    ids = set(A.raw_charges(spark, source).select("row_id").toPandas().row_id)
    expected = []
    for m in msgs.itertuples():
        act = (m.action or "").strip().upper()
        empty = all(getattr(m, f) is None for f in ("Statute", "ChargeOffenseDescription", "DispositionDate"))
        if act not in ("UPDATE", "DELETE"):
            expected.append((m.amendment_id, m.row_id, "unknown_action"))
        elif m.row_id not in ids:
            expected.append((m.amendment_id, m.row_id, "missing_row"))
        elif act == "UPDATE" and empty:
            expected.append((m.amendment_id, m.row_id, "empty_update"))
    assert sorted(map(tuple, q[["amendment_id", "row_id", "reason"]].values.tolist())) == sorted(expected)


def test_a_later_feed_keeps_earlier_corrections(spark, source, tmp_path):
    """Two feeds, one after the other, leave the stored charge table as one feed with all messages."""
    messages = A.load_amendments(spark, source)
    for name, part in (("first", "amendment_id % 2 = 0"), ("second", "amendment_id % 2 = 1")):
        os.makedirs(tmp_path / name)
        os.symlink(os.path.join(source, "charge_records.parquet"), tmp_path / name / "charge_records.parquet")
        messages.filter(part).write.parquet(str(tmp_path / name / "charge_amendments.parquet"))
        A.apply_charge_amendments(spark, str(tmp_path / name), out=str(tmp_path / "two"))
    stored = read_table(spark, str(tmp_path / "two" / "charges"))
    assert_same_rows(stored, A.apply_charge_amendments(spark, source, out=str(tmp_path / "one")).toPandas())


def related_counts(charges: pd.DataFrame) -> dict[str, int]:
    """Per other code: people who hold it and the default selection."""
    held = charges.assign(Statute=charges.Statute.str.strip()).dropna().groupby("Defendant_ID").Statute.agg(set)
    return dict(Counter(code for codes in held if DEFAULT_SELECTION in codes for code in codes - {DEFAULT_SELECTION}))


def test_related_counts_before_and_after(spark, source):
    charges = A.raw_charges(spark, source).select("row_id", "Statute", "ChargeOffenseDescription", "DispositionDate").toPandas()
    people = load_prepared(spark, source).select("row_id", "Defendant_ID").toPandas()
    counts = []
    for version in (charges, replay(charges, A.load_amendments(spark, source).toPandas())):
        codes = version[["row_id", "Statute"]].merge(people, on="row_id")
        counts.append(related_counts(codes[~codes.Statute.isin(NULL_TOKENS)]))
    before, after = counts
    got = {r.Statute: (r.before, r.after, r.delta) for r in A.related_charges_after_amendments(spark, source).collect()}
    assert got == {c: (before.get(c, 0), after.get(c, 0), after.get(c, 0) - before.get(c, 0)) for c in before | after}
