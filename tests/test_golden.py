"""A handful of rows, with results worked out by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from cohortlens.constants import DEFAULT_SELECTION, DEFENDANT_SALT, DOB_SALT, FAMILY_CODE, FAMILY_SELECTION
from cohortlens.operators import demographics as demo
from cohortlens.operators import insights as ins
from cohortlens.operators import officers as off
from cohortlens.operators import related as rel
from cohortlens.operators import screening as scr
from cohortlens.operators import selectors as sel
from cohortlens.operators import timeline as tl
from cohortlens.operators.prepare import prepare_records
from cohortlens.operators.selection import Selection, cohort_size
from cohortlens.plans.reports import cohort_summary_of, dashboard_insights_of
from cohortlens.sources.extract import map_null_tokens

# Made-up people, officers and charges for this test.
DEMO = [
    (1, "ODELL, PRIYA", "1988-05-17", DEFAULT_SELECTION, "HARBOR PD", "KEANE, T", "2021-03-08", "A", "F", "32"),
    (2, "ODELL, PRIYA", "1988-05-17", "806.13(1)", "HARBOR PD", "KEANE, T", "2021-03-11", "A", "F", "32"),
    (3, "ODELL, PRIYA", "1988-05-17", "893.13(6)(B)", "HARBOR PD", "KEANE, T", "2021-04-02", "A", "F", "32"),
    (4, "LINDQVIST, TOMAS", "1999-11-02", DEFAULT_SELECTION, "HARBOR PD", "KEANE, T", "2022-07-19", "W", "M", "22"),
    (5, "LINDQVIST, TOMAS", "1999-11-02", "893.13(6)(B)", "HARBOR PD", "KEANE, T", "2022-07-20", "W", "M", "22"),
    (6, "MBEKI, SOLOMON", "1960-02-29", f"{FAMILY_CODE}(1)", "RIVER COUNTY SO", "ORTEGA, L", "2019-12-24", "B", "M", "59"),
    (7, "MBEKI, SOLOMON", "1960-02-29", "806.13(1)", "RIVER COUNTY SO", "ORTEGA, L", "2020-01-15", "B", "M", "59"),
    (8, "VANCE, RUTH", "1975-08-30", DEFAULT_SELECTION, "RIVER COUNTY SO", "ORTEGA, L", "2020-10-01", "W", "F", "41"),
]
DESCRIPTIONS = {
    f"{FAMILY_CODE}(1)": ("Display weapon in felony", "DISPLAY WEAPON IN FELONY"),
    DEFAULT_SELECTION: ("Carry firearm in felony", "CARRY FIREARM IN FELONY"),
    "893.13(6)(B)": ("Cannabis, small amount", "POSS. CANNABIS 15 GRAMS"),
    "806.13(1)": ("Criminal mischief", "CRIMINAL MISCHIEF"),
}
SCHEMA = (
    "row_id bigint, Defendant string, DOB string, Statute string, Lead_Agency string, Lead_Officer string, "
    "OffenseDate string, Race_Tier_1 string, Gender string, Age_At_Offense string, "
    "Statute_Description string, ChargeOffenseDescription string"
)


@pytest.fixture(scope="module")
def prepared(spark):
    rows = [r + DESCRIPTIONS[r[3]] for r in DEMO]
    return prepare_records(map_null_tokens(spark.createDataFrame(rows, SCHEMA))).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_entity_key(prepared):
    name, born = (hashlib.sha256((v + salt).encode()).hexdigest()[:8] for v, salt in (("ODELL, PRIYA", DEFENDANT_SALT), ("1988-05-17", DOB_SALT)))
    assert prepared.filter("row_id = 1").first().Defendant_ID == f"ID_{name}_ID_{born}"


@pytest.mark.parametrize(
    "selection,agency,n,race,gender,age",
    [
        (DEFAULT_SELECTION, None, 3, {"White": 2, "Asian": 1}, {"Female": 2, "Male": 1}, {"18-25": 1, "26-35": 1, "36-45": 1}),
        (FAMILY_SELECTION, None, 4, {"White": 2, "Asian": 1, "Black": 1}, {"Female": 2, "Male": 2},
         {"18-25": 1, "26-35": 1, "36-45": 1, "56+": 1}),
        (FAMILY_SELECTION, "RIVER COUNTY SO", 2, {"Black": 1, "White": 1}, {"Female": 1, "Male": 1}, {"36-45": 1, "56+": 1}),
    ],
)
def test_cohort_breakdowns(prepared, selection, agency, n, race, gender, age):
    s = Selection(selection, agency)
    assert cohort_size(prepared, s).first().total_defendants == n
    d = demo.cohort_demographics(prepared, s)
    for dim, expected in (("race", race), ("gender", gender), ("age", age)):
        assert as_dict(d.filter(F.col("dimension") == dim), "label", "defendants") == expected


def test_related_codes_and_display(prepared):
    r = rel.related_charges(prepared, Selection(DEFAULT_SELECTION))
    assert as_dict(r, "Statute", "Unique_Defendants") == {"893.13(6)(B)": 2, "806.13(1)": 1}
    assert as_dict(r, "Statute", "Display_Description") == {
        "893.13(6)(B)": "POSSESSION CANNABIS 15 GRAMS",
        "806.13(1)": "CRIMINAL MISCHIEF",
    }
    assert as_dict(rel.related_charges(prepared, Selection(FAMILY_SELECTION, "RIVER COUNTY SO")), "Statute", "Unique_Defendants") == {"806.13(1)": 1}


def test_race_shares_and_alerts(prepared):
    d = demo.cohort_demographics(prepared, Selection()).withColumn("selection", F.lit(DEFAULT_SELECTION))
    race = demo.race_breakdown(d, ("selection",))
    assert as_dict(race, "label", "Percentage") == {"White": 66.7, "Asian": 33.3}
    assert ins.dominant_race_alert(race).first().message == f"White defendants represent 66.7% of {FAMILY_CODE}(2) charges"
    assert ins.top_race_shares(race).first().message == "White: 2 (66.7%), Asian: 1 (33.3%)"


@pytest.mark.parametrize(
    "selection,agency,expected",
    [
        (DEFAULT_SELECTION, None, {"dominant": f"White defendants represent 66.7% of {FAMILY_CODE}(2) charges",
                             "young": "Young adults (18-35) account for 66.7% of defendants",
                             "marijuana": f"2 defendants (66.7%) have marijuana charges (893.13) along with {FAMILY_CODE}(2)"}),
        (FAMILY_SELECTION, None, {"marijuana": f"2 defendants (50.0%) have marijuana charges (893.13) along with All {FAMILY_CODE}"}),
        (FAMILY_SELECTION, "RIVER COUNTY SO", {}),
    ],
)
def test_insights(prepared, selection, agency, expected):
    feed = dashboard_insights_of(prepared, Selection(selection, agency)).orderBy("position").collect()
    kinds = [r.kind for r in feed]
    assert kinds[0] == "top_groups"
    assert "top_officer" in kinds and "top_code" not in kinds
    got = {r.kind: r.message for r in feed if r.kind in ("dominant", "young", "marijuana")}
    assert got == expected
    assert [r.position for r in feed] == list(range(1, len(feed) + 1))


def test_officers(prepared):
    a = off.officer_activity(prepared)
    got = {r.Lead_Officer: (r.Total_Charges, r["790_07_Charges"], r.Other_Charges) for r in a.collect()}
    assert got == {"KEANE, T": (5, 2, 3), "ORTEGA, L": (3, 2, 1)}


def test_timelines(prepared):
    listed = scr.first_qualifying_defendants(scr.defendant_screen(prepared))
    rows = tl.timelines(prepared, listed, bounded=True).collect()
    ids = {r.row_id: r.Defendant_ID for r in prepared.select("row_id", "Defendant_ID").collect()}
    assert {r.Defendant for r in rows} == {ids[1], ids[4]}
    first = next(r for r in rows if r.Defendant == ids[1])
    assert (first.Officer, first.Total_Charges) == ("KEANE, T", 3)
    assert first.Charges == f"{FAMILY_CODE}(2), 806.13(1), 893.13(6)(B)"
    assert first.Charge_1 == "CARRY FIREARM IN FELONY (03/08/2021)"
    assert first.Charge_2 == "CRIMINAL MISCHIEF (03/11/2021)"
    assert first.Charge_3 == "\U0001F33F POSS. CANNABIS 15 GRAMS (04/02/2021)"
    assert first.Charge_4 is None and first.Charge_5 is None
    assert {r.Defendant: r.Total_Charges for r in rows}[ids[4]] == 2


def test_selectors(prepared):
    assert [r.value for r in sel.statute_selector_values(prepared).orderBy("position").collect()] == [
        FAMILY_SELECTION, f"{FAMILY_CODE}(1)", DEFAULT_SELECTION]
    assert [r.value for r in sel.agency_selector_values(prepared).orderBy("position").collect()] == [
        "All Agencies", "HARBOR PD", "RIVER COUNTY SO"]


def test_summary_empty_selection_still_one_row(prepared):
    rows = cohort_summary_of(prepared, Selection("999.99")).collect()
    assert len(rows) == 1 and rows[0].total_defendants == 0 and rows[0].related_codes == 0


MINIMAL_SCHEMA = (
    "row_id bigint, Defendant_ID string, Statute string, Statute_Description string, "
    "ChargeOffenseDescription string, Lead_Agency string, Lead_Officer string, Is_790_Charge boolean, "
    "Is_790_07_Any boolean, Race_Display string, Race_Tier_1 string, Gender_Display string, Age_Group string"
)
# Two already-prepared made-up rows with no date columns.
MINIMAL = [
    (1, "ID_P", FAMILY_CODE, "Weapon in felony", "WEAPON IN FELONY", "HARBOR PD", "KEANE, T", True, True,
     "Black", "B", "Male", "18-25"),
    (2, "ID_Q", "806.13", "Criminal mischief", "CRIMINAL MISCHIEF", "RIVER COUNTY SO", "ORTEGA, L", False, False,
     "White", "W", "Female", "26-35"),
]


def test_minimal_prepared_rows(spark):
    prepared = spark.createDataFrame(MINIMAL, MINIMAL_SCHEMA)
    exact = dashboard_insights_of(prepared, Selection(DEFAULT_SELECTION)).collect()
    assert [r.kind for r in exact] == ["top_officer"]
    assert exact[0].message == f"KEANE, T with 1 total charges (1 are {FAMILY_CODE} charges)"
    family = dashboard_insights_of(prepared, Selection(FAMILY_SELECTION)).collect()
    assert cohort_size(prepared, Selection(FAMILY_SELECTION)).first().total_defendants == 1
    assert "top_code" not in [r.kind for r in family]
    assert rel.related_charges(prepared, Selection(FAMILY_SELECTION)).count() == 0
