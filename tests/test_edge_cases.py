"""Edge cases of preparation, screening, ordering and rounding, on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION, FAMILY_CODE
from cohortlens.functions.numbers import percent
from cohortlens.operators import insights as ins
from cohortlens.operators import related as rel
from cohortlens.operators import screening as scr
from cohortlens.operators import timeline as tl
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import Selection, cohort_size
from cohortlens.sources.extract import MissingColumnError, map_null_tokens, read_charge_extract

BASE = "row_id bigint, Defendant string, DOB string, Statute string"


def prep(spark, rows, schema):
    return prepare_records(map_null_tokens(spark.createDataFrame(rows, schema)))


def test_csv_read_keeps_text_quotes_and_newlines(spark, tmp_path):
    path = tmp_path / "extract.csv"
    # Made-up rows: a doubled-quote field, a quoted newline and a null token.
    path.write_text(
        'row_id,Defendant,DOB,Statute,ChargeOffenseDescription\n'
        '1,"x ""q"", y",N/A,790.10,"line one\nline two"\n'
    )
    df = read_charge_extract(spark, str(path), fmt="csv")
    rows = df.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.Defendant, r.DOB, r.Statute, r.ChargeOffenseDescription) == ('x "q", y', None, "790.10", "line one\nline two")


def test_missing_required_column_fails(spark, tmp_path):
    path = str(tmp_path / "no_statute")
    spark.createDataFrame([(1, "A", "B")], "row_id bigint, Defendant string, DOB string").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_charge_extract(spark, path)


def test_only_required_columns_get_defaults(spark):
    p = prep(spark, [(1, "Ann", "1/2/1990", FAMILY_CODE)], BASE).first()
    assert p.Statute_Description == "No Description Available"
    assert p.ChargeOffenseDescription == "No Charge Description Available"
    assert (p.Lead_Agency, p.Lead_Officer) == ("Unknown Agency", "Unknown Officer")
    assert (p.Race_Tier_1, p.Race_Display, p.Gender_Display, p.Age_Group) == ("U", "Unknown", "Unknown", "Unknown")
    assert p.OffenseDate is None


def test_tokens_follow_exact_text(spark):
    rows = [(1, "Ann", "1990-01-01", "1"), (2, "ann", "1990-01-01", "1"), (3, None, None, "1")]
    ids = {r.row_id: r.Defendant_ID for r in prep(spark, rows, BASE).collect()}
    assert ids[1] != ids[2]
    assert ids[3] == "Unknown_Unknown"


def test_dates_strip_agency_and_age_bands(spark):
    schema = BASE + ", OffenseDate string, Lead_Agency string, Age_At_Offense string"
    dates = ["2024-01-02", "1/2/2024", "2024-02-30", "bad", "01/02/2024 9:05", None, "x", "y"]
    ages = ["-1", "0", "18", "24.9", "25", "55", "100", None]
    rows = [(i, "A", "B", f"\t{FAMILY_CODE} ", dates[i], "   ", ages[i]) for i in range(8)]
    out = sorted(prep(spark, rows, schema).collect(), key=lambda r: r.row_id)
    assert [str(r.OffenseDate) if r.OffenseDate else None for r in out[:5]] == [
        "2024-01-02 00:00:00", "2024-01-02 00:00:00", None, None, "2024-01-02 09:05:00"]
    assert out[0].Statute == FAMILY_CODE and out[0].Lead_Agency == ""
    assert [r.Age_Group for r in out] == ["Unknown", "Under 18", "18-25", "18-25", "26-35", "56+", "Unknown", "Unknown"]
    bad_age = prep(spark, [(9, "A", "B", "1", None, None, "abc")], schema).first()
    assert bad_age.Age_Group == "Unknown" and bad_age.Age_At_Offense is None


def test_family_and_topic_patterns(spark):
    codes = [FAMILY_CODE, DEFAULT_SELECTION, f"{FAMILY_CODE}1", f"{FAMILY_CODE} (2)", "893-13", "893.135", "7901.5", None]
    rows = [(i, "A", "B", c) for i, c in enumerate(codes)]
    out = sorted(prep(spark, rows, BASE).collect(), key=lambda r: r.row_id)
    assert [r.Is_790_07_Any for r in out] == [True, True, False, False, False, False, False, False]
    assert out[6].Is_790_Charge and not out[7].Is_790_Charge
    flags = {r.row_id: r.topic_code for r in scr.keyword_flags(prep(spark, rows, BASE)).collect()}
    assert (flags[4], flags[5]) == (False, True)
    coded = spark.createDataFrame([("s", c, 1) for c in ("893-13", "893.135", "893.14")], "selection string, Statute string, Unique_Defendants long")
    assert [r.Statute for r in coded.filter(F.col("Statute").rlike(ins.TOPIC_CODE_REGEX)).collect()] == ["893-13", "893.135"]


def test_description_rewrites_and_cut(spark):
    from cohortlens.functions.text import clean_display

    texts = ["W/O", "W/INTENT", "poss.", "A&B", "x" * 50, "y" * 51, " POSS. X ", None, "No Description Available"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(clean_display(F.col("t")).alias("d")).collect()]
    assert got == ["WITHO", "WITHINTENT", "poss.", "AANDB", "x" * 50, "y" * 47 + "...", "POSSESSION X", "Unknown", "Unknown"]


def test_keyword_after_cut_qualifies_but_is_unmarked(spark):
    schema = BASE + ", ChargeOffenseDescription string, OffenseDate string"
    text = "A" * 55 + " THC"
    df = prep(spark, [(1, "P", "D", FAMILY_CODE, "GUN", "2024-01-01"), (2, "P", "D", "999.1", text, "2024-01-02")], schema)
    screen = scr.defendant_screen(df)
    assert scr.qualifying_defendants(screen).count() == 1
    label = {r.row_id: r.label for r in tl.event_labels(df).collect()}[2]
    assert label == "A" * 50 + "... (01/02/2024)"


def test_agency_scope_limits_cohort_and_secondary(spark):
    schema = BASE + ", Lead_Agency string"
    df = prep(spark, [(1, "P", "D", DEFAULT_SELECTION, "X"), (2, "P", "D", "843.02", "Y")], schema)
    s = Selection(DEFAULT_SELECTION, "X")
    assert cohort_size(df, s).first().total_defendants == 1
    assert rel.related_charges(df, s).count() == 0


def test_null_codes_in_counts_and_first_codes(spark):
    schema = BASE + ", Lead_Officer string, OffenseDate string"
    rows = [(1, "P", "D", FAMILY_CODE, "O", "2024-01-01"), (2, "P", "D", None, "O", "2024-01-02"), (3, "P", "D", "893.13", "O", "2024-01-03")]
    df = prep(spark, rows, schema)
    from cohortlens.operators.officers import officer_activity

    assert officer_activity(df).first().Total_Charges == 2
    assert tl.charge_totals(df).first().Total_Charges == 3
    assert tl.first_codes(df).first().Charges == f"{FAMILY_CODE}, 893.13"


def test_screen_keywords_span_rows(spark):
    schema = BASE + ", ChargeOffenseDescription string"
    rows = [
        (1, "H", "D", FAMILY_CODE, "GUN"), (2, "H", "D", "1.1", "HEALTHCARE FRAUD"),
        (3, "C", "D", FAMILY_CODE, "GUN"), (4, "C", "D", "1.2", "CANNABIS"), (5, "C", "D", "1.3", "TRAFFIC STOP"),
    ]
    q = scr.qualifying_defendants(scr.defendant_screen(prep(spark, rows, schema)))
    ids = {r.row_id: r.Defendant_ID for r in prep(spark, rows, schema).collect()}
    assert [r.Defendant_ID for r in q.collect()] == [ids[1]]


def test_event_order_ties_and_null_dates(spark):
    schema = BASE + ", OffenseDate string"
    rows = [(5, "P", "D", "a", None), (3, "P", "D", "b", "2024-01-02"), (4, "P", "D", "c", "2024-01-02"),
            (1, "P", "D", "d", None), (2, "P", "D", "e", "2024-01-03")]
    seq = {r.row_id: r.seq for r in tl.event_sequence(prep(spark, rows, schema)).collect()}
    assert seq == {3: 1, 4: 2, 2: 3, 1: 4, 5: 5}


def test_fifty_first_qualifiers_cut_the_last(spark):
    schema = BASE + ", ChargeOffenseDescription string"
    rows = []
    for i in range(51):
        rows += [(2 * i, f"P{i}", "D", FAMILY_CODE, "GUN"), (2 * i + 1, f"P{i}", "D", "893.13", "X")]
    df = prep(spark, rows, schema)
    listed = scr.first_qualifying_defendants(scr.defendant_screen(df)).collect()
    assert len(listed) == 50 and max(r.first_family_row_id for r in listed) == 98


def test_topic_overlap_can_pass_100(spark):
    rows = [(1, "P", "D", DEFAULT_SELECTION), (2, "P", "D", "893.13(1)"), (3, "P", "D", "893.13(2)")]
    df = prep(spark, rows, BASE)
    s = Selection()
    related = rel.related_charges(df, s).withColumn("selection", F.lit(s.statute))
    m = ins.marijuana_overlap_insight(related, cohort_size(df, s)).first()
    assert (m.defendants, m.share) == (2, 200.0)


def test_modal_officer_least_name_on_ties(spark):
    schema = BASE + ", Lead_Officer string"
    rows = [(i, "P", "D", "1", o) for i, o in enumerate(["B", "A", "B", "A"])]
    assert tl.modal_officer(prep(spark, rows, schema)).first().Officer == "A"


def test_rounding_half_even_and_strict_threshold(spark):
    df = spark.createDataFrame([(1, 16), (3, 5)], "n long, d long")
    assert [r.p for r in df.select(percent("n", "d").alias("p")).collect()] == [6.2, 60.0]
    race = spark.createDataFrame([("s", 1, "Black", 3, 60.0)], "selection string, position int, label string, defendants long, Percentage double")
    assert ins.dominant_race_alert(race).count() == 0


def test_empty_screen_keeps_schema(spark):
    df = prep(spark, [(1, "P", "D", "1.1")], BASE)
    listed = scr.first_qualifying_defendants(scr.defendant_screen(df))
    out = tl.timelines(df, listed, bounded=True)
    assert out.count() == 0 and out.columns == list(tl.TIMELINE_COLUMNS)


def test_results_survive_repartition_and_duplicates(spark, sf001):
    from cohortlens.plans.reports import load_prepared

    p = load_prepared(spark, sf001)
    a = rel.related_charges(p, Selection()).select("Statute", "Unique_Defendants").collect()
    b = rel.related_charges(p.repartition(13).unionByName(p.sample(0.3, seed=1)), Selection()).select("Statute", "Unique_Defendants").collect()
    assert sorted(a) == sorted(b)
    n = cohort_size(p, Selection()).first().total_defendants
    assert all(r.Unique_Defendants <= n for r in a)


def test_no_python_udf_in_report_plans(spark, sf001):
    from cohortlens.plans import reports as R

    for job in (R.related_charges_report, R.screened_defendant_timelines, R.dashboard_insights, R.defendant_event_sequence):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_plans_as_take_ordered(spark, sf001):
    from cohortlens.plans import reports as R

    plan = R.top_related_codes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_pseudonymized_output_has_no_raw_values(spark, sf001):
    from cohortlens.plans.refresh import prepare_charge_records

    raw = spark.read.parquet(os.path.join(sf001, "charge_records.parquet"))
    p = prepare_charge_records(spark, sf001)
    assert "Defendant" not in p.columns and "DOB" not in p.columns
    names = raw.select(F.col("Defendant").alias("v")).filter(F.col("v").isNotNull()).distinct()
    for c in p.columns:
        if dict(p.dtypes)[c] == "string":
            assert p.join(names, p[c] == names.v, "left_semi").count() == 0, c


def test_event_sequence_splits_a_crowded_day(spark):
    from pyspark.sql import Window

    schema = BASE + ", OffenseDate string"
    # One made-up defendant with many rows on one day (two times), plus null dates and a second person.
    rows = [(i, "HOT", "D", "x", "01/02/2024" if i % 3 else "01/02/2024 9:05") for i in range(40)]
    rows += [(100 + i, "HOT", "D", "x", None) for i in range(5)] + [(200, "P", "D", "x", "01/01/2024")]
    df = prep(spark, rows, schema)
    got = {r.row_id: r.seq for r in tl.event_sequence(df).collect()}
    w = Window.partitionBy("Defendant_ID").orderBy(F.col("OffenseDate").asc_nulls_last(), "row_id")
    ref = {r.row_id: r.seq for r in df.select("row_id", F.row_number().over(w).alias("seq")).collect()}
    assert got == ref
