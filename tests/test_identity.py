"""Identity resolution on made-up rows with known answers, and on the stored tables."""

from pyspark.sql import functions as F

from cohortlens.operators.identity import resolve_persons
from cohortlens.plans import quality as Q

SCHEMA = "row_id bigint, CaseNumber string, Defendant string, DOB string"


def test_resolves_variants_and_placeholders(spark):
    # Made-up names and dates for the test; none refers to a real person.
    data = [
        (1, "C1", "DOE, JANE", "01/02/1980"),
        (2, "C2", "doe,  jane ", "1980-01-02"),  # case and spacing variant, ISO date
        (3, "C1", "DOE, JAME", "01/02/1980"),  # one letter substituted, in a case of hers
        (4, "C4", "DOE, JANE", "02/01/1980"),  # month and day swapped
        (5, "C5", "ROE, RICHARD", "05/06/1970"),  # someone else
        (6, "C1", "UNIDENTIFIED, SUBJECT", "01/01/1900"),  # placeholder in Jane's case
        (7, "C6", None, None),  # placeholder alone in its case
        (8, "C5", None, "05/06/1970"),  # no name, in Richard's case
        (9, "C2", "DOE, JAANE", "01/02/1980"),  # one letter inserted
        (10, "C4", "DOE, JNE", "1980-01-02"),  # one letter dropped
        (11, "C4", "DOE, JANE", "01/02/1980"),
        (12, "C9", "DOE, JAKE", "01/02/1980"),  # a stranger born on the same day
    ]
    out = {r.row_id: r for r in resolve_persons(spark.createDataFrame(data, SCHEMA)).collect()}
    jane = {out[i].person_id for i in (1, 2, 3, 4, 6, 9, 10)}
    assert len(jane) == 1
    assert out[5].person_id not in jane
    assert out[12].person_id not in jane
    assert out[6].resolved_by == "case" and out[8].resolved_by == "case"
    assert out[8].person_id == out[5].person_id
    assert out[7].resolved_by == "unresolved" and out[7].person_id == out[7].Defendant_ID
    assert all(r.person_id.startswith("ID_") or r.person_id.startswith("Unknown") for r in out.values())


def test_every_row_once_on_tables(spark, sf001):
    df = Q.defendant_identity_resolution(spark, sf001)
    n = spark.read.parquet(f"{sf001}/charge_records.parquet").count()
    assert df.count() == n == df.select("row_id").distinct().count()
    assert df.filter(F.col("person_id").isNull()).count() == 0


def test_extract_is_read_twice_at_most(spark):
    data = [(i, f"C{i // 3}", f"DOE, {'ABCDEFG'[i % 7]}", f"01/0{1 + i % 9}/1980") for i in range(60)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = spark.createDataFrame(data, SCHEMA).mapInArrow(counted, SCHEMA)
    assert resolve_persons(raw).count() == len(data)
    assert read.value <= 2 * len(data)


def test_rows_without_a_case_stay_by_themselves(spark):
    # Made-up names and dates for the test; none refers to a real person.
    data = [
        (1, None, "DOE, JANE", "01/02/1980"),
        (2, None, "DOE, JAME", "01/02/1980"),  # one letter apart, but in no case with her
        (3, None, None, "01/02/1980"),
        (4, None, "DOE, JANE", "1980-01-02"),
        (None, None, None, None),
    ]
    out = {r.row_id: r for r in resolve_persons(spark.createDataFrame(data, SCHEMA)).collect()}
    assert out[1].person_id == out[4].person_id != out[2].person_id
    assert out[3].resolved_by == out[None].resolved_by == "unresolved"
