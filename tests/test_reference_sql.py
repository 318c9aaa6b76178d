"""Each job equals its reference SQL, run by DuckDB over the same stored tables."""

import pytest

from cohortlens.plans import quality as Q
from cohortlens.plans import reference_sql as S
from cohortlens.plans import reports as R
from frames import assert_same_rows, duckdb_result

CASES = [
    (Q.read_charge_extract, S.READ_CHARGE_EXTRACT_SQL),
    (R.prepared_charges, S.PREPARED_CHARGES_SQL),
    (Q.pseudonymized_defendants, S.PSEUDONYMIZED_DEFENDANTS_SQL),
    (R.related_charges_report, S.RELATED_CHARGES_REPORT_SQL),
    (R.top_related_codes, S.TOP_RELATED_CODES_SQL),
    (R.cohort_demographics, S.COHORT_DEMOGRAPHICS_SQL),
    (R.cohort_age_race_counts, S.COHORT_AGE_RACE_COUNTS_SQL),
    (R.race_breakdown, S.RACE_BREAKDOWN_SQL),
    (R.gender_breakdown, S.GENDER_BREAKDOWN_SQL),
    (R.age_breakdown, S.AGE_BREAKDOWN_SQL),
    (R.cohort_summary, S.COHORT_SUMMARY_SQL),
    (R.cohort_members_report, S.COHORT_MEMBERS_SQL),
    (R.cohort_charge_rows_report, S.COHORT_CHARGE_ROWS_SQL),
    (R.secondary_charge_rows_report, S.SECONDARY_CHARGE_ROWS_SQL),
    (R.officer_activity_report, S.OFFICER_ACTIVITY_REPORT_SQL),
    (R.top_officers, S.TOP_OFFICERS_SQL),
    (R.top_officer_insight, S.TOP_OFFICER_INSIGHT_SQL),
    (R.family_officer_charge_rows, S.FAMILY_OFFICER_CHARGE_ROWS_SQL),
    (R.officer_activity_by_agency, S.OFFICER_ACTIVITY_BY_AGENCY_SQL),
    (R.top_race_shares, S.TOP_RACE_SHARES_SQL),
    (R.dominant_race_alert, S.DOMINANT_RACE_ALERT_SQL),
    (R.young_adult_share_alert, S.YOUNG_ADULT_SHARE_ALERT_SQL),
    (R.marijuana_overlap_insight, S.MARIJUANA_OVERLAP_INSIGHT_SQL),
    (R.top3_related_codes_insight, S.TOP3_RELATED_CODES_INSIGHT_SQL),
    (R.dashboard_insights, S.DASHBOARD_INSIGHTS_SQL),
    (R.statute_selector_values, S.STATUTE_SELECTOR_VALUES_SQL),
    (R.agency_selector_values, S.AGENCY_SELECTOR_VALUES_SQL),
    (R.keyword_screen_flags, S.KEYWORD_SCREEN_FLAGS_SQL),
    (R.excluded_family_defendants, S.EXCLUDED_FAMILY_DEFENDANTS_SQL),
    (R.topic_family_defendants, S.TOPIC_FAMILY_DEFENDANTS_SQL),
    (R.first_qualifying_defendants, S.FIRST_QUALIFYING_DEFENDANTS_SQL),
    (R.screening_funnel, S.SCREENING_FUNNEL_SQL),
    (R.timeline_event_labels, S.TIMELINE_EVENT_LABELS_SQL),
    (R.defendant_event_sequence, S.DEFENDANT_EVENT_SEQUENCE_SQL),
    (R.defendant_first_codes, S.DEFENDANT_FIRST_CODES_SQL),
    (R.defendant_timeline_pivot, S.DEFENDANT_TIMELINE_PIVOT_SQL),
    (R.defendant_modal_officer, S.DEFENDANT_MODAL_OFFICER_SQL),
    (R.defendant_charge_totals, S.DEFENDANT_CHARGE_TOTALS_SQL),
    (R.screened_defendant_timelines, S.SCREENED_DEFENDANT_TIMELINES_SQL),
    (R.screened_timelines_uncapped, S.SCREENED_TIMELINES_UNCAPPED_SQL),
    (R.timeline_report_page, S.TIMELINE_REPORT_PAGE_SQL),
    (Q.normalize_charge_descriptions, S.NORMALIZE_CHARGE_DESCRIPTIONS_SQL),
    (Q.statute_display_descriptions, S.STATUTE_DISPLAY_DESCRIPTIONS_SQL),
    (Q.charge_table_profile, S.CHARGE_TABLE_PROFILE_SQL),
    (Q.statute_catalog_coverage, S.STATUTE_CATALOG_COVERAGE_SQL),
    (Q.statute_chapter_rollup, S.STATUTE_CHAPTER_ROLLUP_SQL),
    (Q.duplicate_charge_report, S.DUPLICATE_CHARGE_REPORT_SQL),
    (Q.validate_charge_extract, S.VALIDATE_CHARGE_EXTRACT_SQL),
    (Q.defendant_identity_variants, S.DEFENDANT_IDENTITY_VARIANTS_SQL),
    (R.case_related_charges, S.CASE_RELATED_CHARGES_SQL),
    (R.family_charges_by_year, S.FAMILY_CHARGES_BY_YEAR_SQL),
    (R.officer_agency_mix, S.OFFICER_AGENCY_MIX_SQL),
    (R.family_charge_intervals, S.FAMILY_CHARGE_INTERVALS_SQL),
    (R.agency_family_rates, S.AGENCY_FAMILY_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, sql), job.__name__)
