"""Batch job, stream and correction merge treat absent and extra columns alike, and corrections may come early. All rows are made up."""

import datetime

import pytest

from cohortlens.operators.prepare import PREPARED_COLUMNS
from cohortlens.plans import amendments as A
from cohortlens.plans import refresh
from cohortlens.plans.tables import read_table
from cohortlens.streaming import jobs as J
from frames import rows

MOMENT = datetime.datetime(2024, 5, 1)
MESSAGES = "amendment_id long, row_id long, amended_at timestamp, action string, Statute string, ChargeOffenseDescription string, DispositionDate string"


def write_charges(spark, folder, ids):
    """An extract without race, gender and some more columns, and with one that no job knows."""
    charges = [(i, f"PERSON, {i}", "01/02/1990", "790.10", "N/A", 7, MOMENT) for i in ids]
    frame = spark.createDataFrame(charges, "row_id long, Defendant string, DOB string, Statute string, Lead_Agency string, Court int, extracted_at timestamp")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/charge_records.parquet")


def write_messages(spark, folder, messages):
    spark.createDataFrame(messages, MESSAGES).write.parquet(f"{folder}/charge_amendments.parquet")


def test_absent_and_extra_columns(spark, tmp_path):
    tables = str(tmp_path / "tables")
    write_charges(spark, tables, range(5))
    write_messages(spark, tables, [])
    batch = refresh.prepare_charge_records(spark, tables, str(tmp_path / "batch")).toPandas()
    J.ingest_charges(spark, tables, str(tmp_path / "stream"), str(tmp_path / "progress"))
    A.current_prepared_charges(spark, tables, str(tmp_path / "current"))
    columns = [*PREPARED_COLUMNS, "Court"]
    assert set(batch.columns) == set(columns)
    assert set(batch.Race_Tier_1) == {"U"} and set(batch.Court) == {"7"}
    for other in (spark.read.parquet(str(tmp_path / "stream")), read_table(spark, str(tmp_path / "current"))):
        assert rows(other.toPandas(), columns) == rows(batch, columns)


@pytest.mark.parametrize("stream", [False, True])
def test_corrections_before_their_charge(spark, tmp_path, stream):
    tables = str(tmp_path / "tables")
    write_charges(spark, tables, [1])
    write_messages(spark, tables, [(1, 2, MOMENT, "DELETE", None, None, None), (2, 3, MOMENT, "UPDATE", "812.1", None, None)])

    def merged():
        if stream:
            return J.stream_amendment_merge(spark, tables)
        return A.apply_charge_amendments(spark, tables, str(tmp_path / "merged"))

    assert [row.row_id for row in merged().collect()] == [1]
    write_charges(spark, tables, [2, 3])
    assert {row.row_id: row.Statute for row in merged().collect()} == {1: "790.10", 3: "812.1"}
