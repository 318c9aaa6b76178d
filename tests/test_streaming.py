"""Streaming jobs: after all files arrive, across a stop and restart, results equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from cohortlens.operators import related as rel
from cohortlens.operators.officers import officer_activity
from cohortlens.operators.selection import Selection
from cohortlens.plans import amendments as A
from cohortlens.plans import reports as R
from cohortlens.streaming import jobs as J
from cohortlens.streaming import storage
from frames import rows


def _split(table_file: str, out_dir: str, name: str, order: str, parts: int, reverse=False):
    """Write the table as ``parts`` arrival files ordered by ``order``; returns their paths."""
    t = pq.read_table(table_file).sort_by([(order, "descending" if reverse else "ascending")])
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(out_dir, f"{name}_{i:03d}.parquet")
        pq.write_table(piece, p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def arrivals(small, tmp_path):
    """Arrival folder with the charge files; the second half is held back until ``release`` is called."""
    staging = tmp_path / "staging"
    landing = tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    paths = _split(os.path.join(small, "charge_records.parquet"), str(staging), "charge_records", "extracted_at", 6)
    for p in paths[:3]:
        os.link(p, landing / os.path.basename(p))

    def release():
        for p in paths[3:]:
            os.link(p, landing / os.path.basename(p))

    return str(landing), release


def test_ingest_restart_exactly_once(spark, small, arrivals, tmp_path):
    landing, release = arrivals
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    J.ingest_charges(spark, landing, table, ck, files_per_batch=1)
    release()
    J.ingest_charges(spark, landing, table, ck, files_per_batch=1)
    got = spark.read.parquet(table)
    expected = R.load_prepared(spark, small)
    assert got.count() == expected.count() == got.select("row_id").distinct().count()
    cols = expected.columns
    assert rows(got.select(cols).toPandas(), cols) == rows(expected.toPandas(), cols)


def test_officer_stream_matches_batch(spark, small, arrivals, tmp_path):
    landing, release = arrivals
    folder = str(tmp_path / "officers")
    J.officer_activity_stream(spark, landing, folder, files_per_batch=2)
    release()
    J.officer_activity_stream(spark, landing, folder, files_per_batch=2)
    got = storage.read_latest(spark, os.path.join(folder, "result"), "x int")
    expected = officer_activity(R.load_prepared(spark, small))
    assert rows(got.toPandas(), expected.columns) == rows(expected.toPandas(), expected.columns)


def test_daily_stream_matches_batch(spark, small, arrivals, tmp_path):
    from pyspark.sql import functions as F

    landing, release = arrivals
    folder = str(tmp_path / "daily")
    J.daily_family_stream(spark, landing, folder, files_per_batch=2)
    release()
    J.daily_family_stream(spark, landing, folder, files_per_batch=2)
    got = J.read_daily_family_counts(spark, folder)
    p = R.load_prepared(spark, small).filter(F.col("Is_790_07_Any") & F.col("OffenseDate").isNotNull())
    expected = p.groupBy(F.to_date("OffenseDate").alias("offense_day")).agg(
        F.count(F.lit(1)).alias("charges"), F.count_distinct("Defendant_ID").alias("defendants")
    )
    cols = ["offense_day", "charges", "defendants"]
    assert rows(got.toPandas(), cols) == rows(expected.toPandas(), cols)


def test_related_stream_matches_batch(spark, small, tmp_path):
    staging, landing = tmp_path / "s", tmp_path / "l"
    staging.mkdir()
    landing.mkdir()
    # Newest rows first, so many primary rows arrive after the same person's other rows.
    paths = _split(os.path.join(small, "charge_records.parquet"), str(staging), "charge_records", "extracted_at", 5, reverse=True)
    folder = str(tmp_path / "related")
    for i, p in enumerate(paths):
        os.link(p, landing / os.path.basename(p))
        if i in (1, 4):
            J.related_counts_stream(spark, str(landing), folder, files_per_batch=1)
    got = storage.read_latest(spark, os.path.join(folder, "result"), "x int")
    expected = rel.related_code_counts(R.load_prepared(spark, small), Selection())
    cols = ["Statute", "Unique_Defendants"]
    assert rows(got.toPandas(), cols) == rows(expected.toPandas(), cols)


def test_related_stream_keeps_its_state_in_an_aggregate(spark, small, tmp_path):
    # One call of a Python function for every defendant takes far longer than the counting.
    query = J.related_counts_stream(spark, small, str(tmp_path / "related"))
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]


def test_amendment_stream_any_order_matches_batch(spark, small, tmp_path):
    staging, landing = tmp_path / "s", tmp_path / "l"
    staging.mkdir()
    landing.mkdir()
    # Newest messages first: the stream sees corrections out of order.
    paths = _split(os.path.join(small, "charge_amendments.parquet"), str(staging), "charge_amendments", "amended_at", 4, reverse=True)
    folder = str(tmp_path / "merge")
    for i, p in enumerate(paths):
        os.link(p, landing / os.path.basename(p))
        if i in (0, 3):
            J.amendment_merge_stream(spark, str(landing), folder, files_per_batch=1)
    state = J.read_amendment_state(spark, folder)
    charges = A.raw_charges(spark, small)
    from cohortlens.operators import amendments as am

    got = am.apply_state(charges, state).select("row_id", "Statute", "ChargeOffenseDescription", "DispositionDate", "last_amended_at")
    expected = A.apply_charge_amendments(spark, small, out=str(tmp_path / "batch_state"))
    cols = expected.columns
    assert rows(got.toPandas(), cols) == rows(expected.toPandas(), cols)


def test_running_ingest_picks_up_new_files(spark, small, arrivals, tmp_path):
    landing, release = arrivals
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    query = J.ingest_charges(spark, landing, table, ck, trigger={"processingTime": "1 second"}, files_per_batch=2)
    try:
        query.processAllAvailable()
        first = spark.read.parquet(table).count()
        release()
        query.processAllAvailable()
    finally:
        query.stop()
    total = spark.read.parquet(table)
    expected = R.load_prepared(spark, small).count()
    assert 0 < first < expected == total.count() == total.select("row_id").distinct().count()
