"""Preparation of random made-up raw rows: Spark against the DuckDB statement of the same rules."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.constants import DEFAULT_SELECTION, FAMILY_CODE
from cohortlens.plans import reference_sql as S
from cohortlens.plans import reports as R
from frames import assert_same_rows

# Pools of made-up raw values, including tokens, blanks and malformed text.
BLANKS = ["", " ", "\t", " ", "　", "  "]
POOLS = {
    "Defendant": ["DOE, JANE", "doe, jane", "ROE, RICK", None, "N/A", "NULL", "Ündé, Zoë", "  DOE, JANE "],
    "DOB": ["01/02/1980", "1980-01-02", None, "N/A", "01/01/1900", "13/45/1999"],
    "Statute": [DEFAULT_SELECTION, f" {FAMILY_CODE}(2) ", FAMILY_CODE, f"{FAMILY_CODE}1", f"{FAMILY_CODE} (2)", "893.13(6)(b)", "893-13", None, "", "\t", "NaN"],
    "Statute_Description": ["Weapons; use", None, "Drug control; cannabis", "N/A", "HEALTHCARE fraud"],
    "ChargeOffenseDescription": ["POSS. CANNABIS W/ INTENT", " poss thc oil", None, "TRAFFIC STOP", "A" * 60 + " THC", "W/O LICENSE & ID", "nan"],
    "Lead_Agency": ["SHERIFF ", "Sheriff", "STRAßE PD", None, "NULL", "   "],
    "Lead_Officer": [" SMITH, J", "\tsmith, j", "   ", None, "NULL", "JONES, K"],
    "Race_Tier_1": ["B", " w", "h ", "X", "U", None, "N/A", "o"],
    "Gender": ["M", "f ", "Male", "", None, "U"],
    "Age_At_Offense": ["23", "23.0", "UNK", "-1", "", None, "17.9", "100", "55"],
    "OffenseDate": ["01/02/2024", "1/2/2024", "2024-01-02", "02/30/2019", "UNKNOWN", "", None, "01/02/2024 9:05", "12/31/2020 23:59"],
    "ArrestDate": ["01/03/2024", "2024-01-03", None],
    "FileDate": ["01/04/2024", None],
    "DispositionDate": ["01/05/2024", None, "N/A"],
}


def test_random_rows_prepare_like_sql(spark, tmp_path):
    rng = random.Random(20240110)
    n = 1500
    cols = {"row_id": list(range(n)), "CaseNumber": [f"2020-CF-{rng.randint(1, 300):09d}" for _ in range(n)]}
    for c, pool in POOLS.items():
        cols[c] = [rng.choice(pool) for _ in range(n)]
    cols["extracted_at"] = [pa.scalar(1_600_000_000_000_000 + i, pa.timestamp("us", tz="UTC")).as_py() for i in range(n)]
    order = ["row_id", "CaseNumber", *POOLS.keys(), "extracted_at"]
    table = pa.table({c: cols[c] for c in order})
    folder = tmp_path / "tables"
    folder.mkdir()
    pq.write_table(table, folder / "charge_records.parquet")
    source = str(folder)
    assert_same_rows(R.prepared_charges(spark, source), duckdb_result_only(source, S.PREPARED_CHARGES_SQL), "prepared")
    assert_same_rows(R.related_charges_report(spark, source), duckdb_result_only(source, S.RELATED_CHARGES_REPORT_SQL), "related")
    assert_same_rows(R.keyword_screen_flags(spark, source), duckdb_result_only(source, S.KEYWORD_SCREEN_FLAGS_SQL), "flags")


def duckdb_result_only(source, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW charge_records AS SELECT * FROM read_parquet('{source}/charge_records.parquet')")
    return con.execute(sql).df()
