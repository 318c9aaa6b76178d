"""Reference SQL (DuckDB dialect) stating what each report returns.

These are independent, plain-SQL statements of the report definitions over
the stored tables (registered as views under their table names). The test
suite runs them in DuckDB and compares with the Spark jobs. They are tests,
not an execution path: the jobs never run them.
"""

from __future__ import annotations

from cohortlens.constants import (
    AGE_EDGES,
    AGE_LABELS,
    AGE_ORDER,
    ALL_AGENCIES,
    DEFAULT_SELECTION,
    EXCLUDE_KEYWORDS,
    FAMILY_CODE,
    FAMILY_REGEX,
    FAMILY_SELECTION,
    GENDER_LABELS,
    NULL_TOKENS,
    PINNED_SELECTIONS,
    RACE_LABELS,
    TOPIC_KEYWORDS,
    WHITESPACE_CLASS,
)
from cohortlens.sources.extract import CHARGE_TEXT_COLUMNS


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"



def _null_token(c: str) -> str:
    return f"CASE WHEN {c} IN ({', '.join(_q(t) for t in NULL_TOKENS)}) THEN NULL ELSE {c} END"


def _clean(x: str) -> str:
    r = _strip(x)
    for old, new in (("POSS.", "POSSESSION"), ("W/", "WITH"), ("W/O", "WITHOUT"), ("&", "AND")):
        r = f"replace({r}, {_q(old)}, {_q(new)})"
    return (
        f"(CASE WHEN {x} IS NULL OR {x} = 'No Description Available' THEN 'Unknown' "
        f"WHEN length({r}) > 50 THEN substr({r}, 1, 47) || '...' ELSE {r} END)"
    )


def _contains_any(text: str, words) -> str:
    return "(" + " OR ".join(f"contains({text}, {_q(w)})" for w in words) + ")"


def _date(c: str) -> str:
    return (
        f"coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%m/%d/%Y'), "
        f"try_strptime({c}, '%m/%d/%Y %H:%M'))"
    )


def _case_map(c: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {_q(k)} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {c} {whens} ELSE 'Unknown' END"


def _age_band(c: str) -> str:
    whens = " ".join(
        f"WHEN {c} >= {lo} AND {c} < {hi} THEN {_q(label)}"
        for lo, hi, label in zip(AGE_EDGES[:-1], AGE_EDGES[1:], AGE_LABELS)
    )
    return f"CASE {whens} ELSE 'Unknown' END"


RAW_CHARGES_SQL = (
    "SELECT row_id, "
    + ", ".join(f"{_null_token(c)} AS {c}" for c in CHARGE_TEXT_COLUMNS)
    + ", extracted_at FROM charge_records"
)

PREPARED_CHARGES_SQL = f"""
WITH raw AS ({RAW_CHARGES_SQL}),
p AS (
  SELECT row_id, CaseNumber,
    coalesce('ID_' || substr(sha256(Defendant || 'defendant'), 1, 8), 'Unknown') AS Defendant_Obscured,
    coalesce('ID_' || substr(sha256(DOB || 'dob'), 1, 8), 'Unknown') AS DOB_Obscured,
    {_strip('Statute')} AS Statute,
    coalesce(Statute_Description, 'No Description Available') AS Statute_Description,
    coalesce(ChargeOffenseDescription, 'No Charge Description Available') AS ChargeOffenseDescription,
    coalesce({_strip('Lead_Agency')}, 'Unknown Agency') AS Lead_Agency,
    coalesce({_strip('Lead_Officer')}, 'Unknown Officer') AS Lead_Officer,
    {_strip('upper(Race_Tier_1)')} AS Race_Tier_1,
    {_strip('upper(Gender)')} AS Gender,
    TRY_CAST(Age_At_Offense AS DOUBLE) AS Age_At_Offense,
    {_date('OffenseDate')} AS OffenseDate,
    {_date('ArrestDate')} AS ArrestDate,
    {_date('FileDate')} AS FileDate,
    {_date('DispositionDate')} AS DispositionDate,
    extracted_at
  FROM raw
)
SELECT row_id, CaseNumber, Defendant_Obscured, DOB_Obscured,
  Defendant_Obscured || '_' || DOB_Obscured AS Defendant_ID,
  Statute, Statute_Description, ChargeOffenseDescription, Lead_Agency, Lead_Officer,
  Race_Tier_1, {_case_map('Race_Tier_1', RACE_LABELS)} AS Race_Display,
  Gender, {_case_map('Gender', GENDER_LABELS)} AS Gender_Display,
  Age_At_Offense, {_age_band('Age_At_Offense')} AS Age_Group,
  OffenseDate, ArrestDate, FileDate, DispositionDate, extracted_at,
  coalesce(starts_with(Statute, '790'), false) AS Is_790_Charge,
  coalesce(regexp_matches(Statute, '{FAMILY_REGEX}'), false) AS Is_790_07_Any
FROM p
"""

PSEUDONYMIZED_DEFENDANTS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT row_id, Defendant_Obscured, DOB_Obscured, Defendant_ID FROM prepared
"""


def _primary(selection: str) -> str:
    if selection == FAMILY_SELECTION:
        return f"coalesce(regexp_matches(Statute, '{FAMILY_REGEX}'), false)"
    return f"coalesce(Statute = {_q(selection)}, false)"


def _scope(agency: str | None) -> str:
    if agency in (None, "", ALL_AGENCIES):
        return "true"
    return f"Lead_Agency = {_q(agency)}"


def cohort_ctes(selection: str = DEFAULT_SELECTION, agency: str | None = ALL_AGENCIES) -> str:
    """CTEs prepared, scoped, prim (primary rows), sec (secondary coded rows), related."""
    return f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
scoped AS (SELECT * FROM prepared WHERE {_scope(agency)}),
prim AS (SELECT * FROM scoped WHERE {_primary(selection)}),
sec AS (
  SELECT * FROM scoped
  WHERE Defendant_ID IN (SELECT Defendant_ID FROM prim) AND NOT {_primary(selection)} AND Statute IS NOT NULL
),
agg AS (
  SELECT Statute, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS Unique_Defendants,
    arg_min(ChargeOffenseDescription, row_id) AS ChargeOffenseDescription,
    arg_min(Statute_Description, row_id) AS Statute_Description
  FROM sec GROUP BY Statute
),
related AS (
  SELECT Statute, Unique_Defendants, ChargeOffenseDescription, Statute_Description,
    CASE WHEN ChargeOffenseDescription IS NOT NULL AND ChargeOffenseDescription <> 'No Charge Description Available'
      THEN {_clean('ChargeOffenseDescription')} ELSE {_clean('Statute_Description')} END AS Display_Description,
    '<b>Statute:</b> ' || Statute || '<br><b>Charge:</b> ' || coalesce(ChargeOffenseDescription, 'N/A')
      || '<br><b>Description:</b> ' || coalesce(Statute_Description, 'N/A')
      || '<br><b>Unique Defendants:</b> ' || CAST(Unique_Defendants AS VARCHAR) AS Hover_Text
  FROM agg
),
demo AS (
  SELECT 'race' AS dimension, Race_Display AS label, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants FROM prim GROUP BY 2
  UNION ALL
  SELECT 'gender', Gender_Display, CAST(count(DISTINCT Defendant_ID) AS BIGINT) FROM prim GROUP BY 2
  UNION ALL
  SELECT 'age', Age_Group, CAST(count(DISTINCT Defendant_ID) AS BIGINT) FROM prim GROUP BY 2
),
n AS (SELECT CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS total FROM prim),
race AS (
  SELECT CAST(row_number() OVER (ORDER BY defendants DESC, label) AS INTEGER) AS position, label, defendants,
    round_even(CAST(defendants AS DOUBLE) / CAST(sum(defendants) OVER () AS DOUBLE) * 100 * 10, 0) / 10 AS Percentage
  FROM demo WHERE dimension = 'race'
),
officers AS (
  SELECT Lead_Officer, CAST(count(Statute) AS BIGINT) AS Total_Charges,
    CAST(count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS "790_07_Charges",
    CAST(count(Statute) - count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS Other_Charges
  FROM prepared GROUP BY Lead_Officer HAVING count(*) FILTER (WHERE Is_790_07_Any) > 0
),
top_officers AS (
  SELECT CAST(row_number() OVER (ORDER BY Total_Charges DESC, Lead_Officer) AS INTEGER) AS position, *
  FROM officers ORDER BY position LIMIT 20
)"""


RELATED_CHARGES_REPORT_SQL = cohort_ctes() + "\nSELECT * FROM related"
TOP_RELATED_CODES_SQL = cohort_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY Unique_Defendants DESC, Statute) AS INTEGER) AS position,
  Statute, Unique_Defendants, Display_Description, Hover_Text
FROM related ORDER BY position LIMIT 20"""
COHORT_DEMOGRAPHICS_SQL = cohort_ctes() + "\nSELECT * FROM demo"
COHORT_AGE_RACE_COUNTS_SQL = cohort_ctes() + """
SELECT Age_Group, Race_Tier_1, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants
FROM prim WHERE Race_Tier_1 IS NOT NULL GROUP BY 1, 2"""
RACE_BREAKDOWN_SQL = cohort_ctes() + "\nSELECT * FROM race"
GENDER_BREAKDOWN_SQL = cohort_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY defendants DESC, label) AS INTEGER) AS position, label, defendants
FROM demo WHERE dimension = 'gender'"""
AGE_BREAKDOWN_SQL = cohort_ctes() + f"""
SELECT CAST(row_number() OVER (ORDER BY list_position([{', '.join(_q(b) for b in AGE_ORDER)}], label)) AS INTEGER) AS position,
  label, defendants
FROM demo WHERE dimension = 'age'"""
COHORT_SUMMARY_SQL = cohort_ctes() + f"""
SELECT {_q(DEFAULT_SELECTION)} AS selection_label, (SELECT total FROM n) AS total_defendants,
  CAST((SELECT count(*) FROM related) AS BIGINT) AS related_codes, {_q(ALL_AGENCIES)} AS agency_label"""
COHORT_MEMBERS_SQL = cohort_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY min(row_id), Defendant_ID) AS BIGINT) AS position, Defendant_ID,
  min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS primary_rows
FROM prim GROUP BY Defendant_ID"""
COHORT_CHARGE_ROWS_SQL = cohort_ctes() + f"""
SELECT row_id, Defendant_ID, Statute, {_primary(DEFAULT_SELECTION)} AS is_primary
FROM scoped WHERE Defendant_ID IN (SELECT Defendant_ID FROM prim)"""
SECONDARY_CHARGE_ROWS_SQL = cohort_ctes() + f"""
SELECT row_id, Defendant_ID, Statute
FROM scoped WHERE Defendant_ID IN (SELECT Defendant_ID FROM prim) AND NOT {_primary(DEFAULT_SELECTION)}"""
OFFICER_ACTIVITY_REPORT_SQL = cohort_ctes() + "\nSELECT * FROM officers"
TOP_OFFICERS_SQL = cohort_ctes() + "\nSELECT * FROM top_officers"
TOP_OFFICER_INSIGHT_SQL = cohort_ctes() + f"""
SELECT Lead_Officer, Total_Charges, "790_07_Charges",
  Lead_Officer || ' with ' || Total_Charges || ' total charges (' || "790_07_Charges" || ' are {FAMILY_CODE} charges)' AS message
FROM top_officers WHERE position = 1"""
FAMILY_OFFICER_CHARGE_ROWS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT row_id, Lead_Officer, Defendant_ID, Statute, Is_790_07_Any FROM prepared
WHERE Lead_Officer IN (SELECT Lead_Officer FROM prepared WHERE Is_790_07_Any)"""
OFFICER_ACTIVITY_BY_AGENCY_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT Lead_Agency, Lead_Officer, CAST(count(Statute) AS BIGINT) AS Total_Charges,
  CAST(count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS "790_07_Charges",
  CAST(count(Statute) - count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS Other_Charges
FROM prepared GROUP BY Lead_Agency, Lead_Officer HAVING count(*) FILTER (WHERE Is_790_07_Any) > 0"""

TOP_RACE_SHARES_SQL = cohort_ctes() + """
SELECT string_agg(label || ': ' || defendants || ' (' || printf('%.1f', Percentage) || '%)', ', ' ORDER BY position) AS message,
  CAST(count(*) AS INTEGER) AS groups
FROM race WHERE position <= 3 HAVING count(*) > 0"""
DOMINANT_RACE_ALERT_SQL = cohort_ctes() + f"""
SELECT label, Percentage,
  label || ' defendants represent ' || printf('%.1f', Percentage) || '% of ' || {_q(DEFAULT_SELECTION)} || ' charges' AS message
FROM race WHERE position = 1 AND Percentage > 60"""
YOUNG_ADULT_SHARE_ALERT_SQL = cohort_ctes() + """,
y AS (
  SELECT CAST(coalesce(sum(defendants), 0) AS BIGINT) AS young_defendants FROM demo
  WHERE dimension = 'age' AND label IN ('18-25', '26-35')
),
s AS (
  SELECT young_defendants, total,
    CASE WHEN total > 0 THEN round_even(CAST(young_defendants AS DOUBLE) / total * 100 * 10, 0) / 10 END AS share
  FROM y, n
)
SELECT young_defendants, share, 'Young adults (18-35) account for ' || printf('%.1f', share) || '% of defendants' AS message
FROM s WHERE total > 0 AND share > 60"""
MARIJUANA_OVERLAP_INSIGHT_SQL = cohort_ctes() + f""",
m AS (SELECT CAST(sum(Unique_Defendants) AS BIGINT) AS defendants, count(*) AS codes FROM related WHERE regexp_matches(Statute, '893.13')),
s AS (SELECT defendants, round_even(CAST(defendants AS DOUBLE) / total * 100 * 10, 0) / 10 AS share FROM m, n WHERE codes > 0)
SELECT defendants, share,
  defendants || ' defendants (' || printf('%.1f', share) || '%) have marijuana charges (893.13) along with ' || {_q(DEFAULT_SELECTION)} AS message
FROM s"""
TOP3_RELATED_CODES_INSIGHT_SQL = cohort_ctes() + """
SELECT CAST(row_number() OVER (ORDER BY Unique_Defendants DESC, Statute) AS INTEGER) AS position, Statute,
  Display_Description || ' (' || Statute || ') - ' || Unique_Defendants || ' defendants' AS message
FROM related WHERE (SELECT count(*) FROM related) >= 3
ORDER BY position LIMIT 3"""


def _insight_union() -> str:
    parts = [
        ("top_groups", 1, TOP_RACE_SHARES_SQL, "0"),
        ("dominant", 2, DOMINANT_RACE_ALERT_SQL, "0"),
        ("young", 3, YOUNG_ADULT_SHARE_ALERT_SQL, "0"),
        ("top_officer", 4, TOP_OFFICER_INSIGHT_SQL, "0"),
        ("marijuana", 5, MARIJUANA_OVERLAP_INSIGHT_SQL, "0"),
        ("top_code", 6, TOP3_RELATED_CODES_INSIGHT_SQL, "position"),
    ]
    selects = [
        f"SELECT {order} AS k, {sub} AS sub, '{kind}' AS kind, message FROM ({sql})"
        for kind, order, sql, sub in parts
    ]
    return (
        "SELECT CAST(row_number() OVER (ORDER BY k, sub) AS INTEGER) AS position, kind, message FROM ("
        + "\nUNION ALL\n".join(selects)
        + ")"
    )


DASHBOARD_INSIGHTS_SQL = _insight_union()

STATUTE_SELECTOR_VALUES_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT * FROM (VALUES {', '.join(f'({i}, {_q(v)})' for i, v in enumerate(PINNED_SELECTIONS, start=1))}) t(position, value)
UNION ALL
SELECT CAST({len(PINNED_SELECTIONS)} + row_number() OVER (ORDER BY value) AS INTEGER), value
FROM (SELECT DISTINCT Statute AS value FROM prepared
      WHERE Is_790_Charge AND Statute NOT IN ({', '.join(_q(v) for v in PINNED_SELECTIONS)}))"""
AGENCY_SELECTOR_VALUES_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT 1 AS position, {_q(ALL_AGENCIES)} AS value
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY value) AS INTEGER), value
FROM (SELECT DISTINCT Lead_Agency AS value FROM prepared)"""

_TEXT = "upper(ChargeOffenseDescription || ' ' || Statute_Description)"
_EXCLUDE = _contains_any(_TEXT, EXCLUDE_KEYWORDS)
_TOPIC = _contains_any(_TEXT, TOPIC_KEYWORDS)
_TOPIC_CODE = "coalesce(contains(Statute, '893.13'), false)"

KEYWORD_SCREEN_FLAGS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT row_id, {_EXCLUDE} AS exclude_hit, {_TOPIC} AS topic_hit, {_TOPIC_CODE} AS topic_code FROM prepared"""

_SCREEN = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
flags AS (SELECT *, {_EXCLUDE} AS ex, ({_TOPIC} OR {_TOPIC_CODE}) AS tp FROM prepared),
scr AS (
  SELECT Defendant_ID, min(row_id) FILTER (WHERE Is_790_07_Any) AS first_family_row_id,
    min(row_id) FILTER (WHERE ex) AS first_hit_row_id,
    CAST(count(*) FILTER (WHERE ex) AS BIGINT) AS hit_rows,
    CAST(count(*) FILTER (WHERE tp) AS BIGINT) AS topic_rows
  FROM flags GROUP BY Defendant_ID HAVING bool_or(Is_790_07_Any)
),
listed AS (
  SELECT CAST(row_number() OVER (ORDER BY first_family_row_id) AS INTEGER) AS position, Defendant_ID, first_family_row_id
  FROM scr WHERE hit_rows = 0 AND topic_rows > 0 ORDER BY first_family_row_id LIMIT 50
)"""

EXCLUDED_FAMILY_DEFENDANTS_SQL = _SCREEN + "\nSELECT Defendant_ID, first_hit_row_id, hit_rows FROM scr WHERE hit_rows > 0"
TOPIC_FAMILY_DEFENDANTS_SQL = _SCREEN + "\nSELECT Defendant_ID, topic_rows FROM scr WHERE topic_rows > 0"
FIRST_QUALIFYING_DEFENDANTS_SQL = _SCREEN + "\nSELECT * FROM listed"
SCREENING_FUNNEL_SQL = _SCREEN + """
SELECT * FROM (VALUES
  (1, 'family', (SELECT count(*) FROM scr)),
  (2, 'excluded', (SELECT count(*) FROM scr WHERE hit_rows > 0)),
  (3, 'not_excluded', (SELECT count(*) FROM scr WHERE hit_rows = 0)),
  (4, 'qualifying', (SELECT count(*) FROM scr WHERE hit_rows = 0 AND topic_rows > 0)),
  (5, 'listed', (SELECT least(count(*), 50) FROM scr WHERE hit_rows = 0 AND topic_rows > 0))
) t(position, stage, defendants)"""

_CUT = "(CASE WHEN length(ChargeOffenseDescription) > 50 THEN substr(ChargeOffenseDescription, 1, 50) || '...' ELSE ChargeOffenseDescription END)"
_LABEL = (
    f"(CASE WHEN {_contains_any('upper(' + _CUT + ')', TOPIC_KEYWORDS)} OR {_TOPIC_CODE} THEN '\U0001F33F ' ELSE '' END)"
    f" || {_CUT} || ' (' || coalesce(strftime(OffenseDate, '%m/%d/%Y'), 'N/A') || ')'"
)

TIMELINE_EVENT_LABELS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT row_id, {_LABEL} AS label FROM prepared"""

_SEQ = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY Defendant_ID ORDER BY OffenseDate ASC NULLS LAST, row_id) AS rn
  FROM prepared
),
slots AS (
  SELECT Defendant_ID, coalesce(string_agg(Statute, ', ' ORDER BY rn), '') AS Charges,
    {', '.join(f"max({_LABEL}) FILTER (WHERE rn = {i}) AS Charge_{i}" for i in range(1, 6))}
  FROM seq WHERE rn <= 5 GROUP BY Defendant_ID
),
officer_counts AS (SELECT Defendant_ID, Lead_Officer, count(*) AS officer_rows FROM prepared GROUP BY 1, 2),
modal AS (
  SELECT Defendant_ID, Lead_Officer AS Officer, CAST(officer_rows AS BIGINT) AS officer_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY Defendant_ID ORDER BY officer_rows DESC, Lead_Officer) AS r
    FROM officer_counts) WHERE r = 1
),
totals AS (SELECT Defendant_ID, CAST(count(*) AS BIGINT) AS Total_Charges FROM prepared GROUP BY 1)"""

DEFENDANT_EVENT_SEQUENCE_SQL = _SEQ + "\nSELECT row_id, Defendant_ID, CAST(rn AS BIGINT) AS seq FROM seq"
DEFENDANT_FIRST_CODES_SQL = _SEQ + "\nSELECT Defendant_ID, Charges FROM slots"
DEFENDANT_TIMELINE_PIVOT_SQL = _SEQ + "\nSELECT Defendant_ID, Charge_1, Charge_2, Charge_3, Charge_4, Charge_5 FROM slots"
DEFENDANT_MODAL_OFFICER_SQL = _SEQ + "\nSELECT * FROM modal"
DEFENDANT_CHARGE_TOTALS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT Defendant_ID, CAST(count(*) AS BIGINT) AS Total_Charges, CAST(count(Statute) AS BIGINT) AS coded_charges,
  CAST(count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS family_charges,
  CAST(count(DISTINCT CaseNumber) AS BIGINT) AS cases
FROM prepared GROUP BY Defendant_ID"""


def _timelines_sql(listed: str) -> str:
    screen_ctes = _SCREEN.split("),\nflags AS", 1)[1]
    return (
        _SEQ
        + ",\nflags AS"
        + screen_ctes
        + f"""
SELECT s.Defendant_ID AS Defendant, m.Officer, t.Total_Charges, s.Charges,
  s.Charge_1, s.Charge_2, s.Charge_3, s.Charge_4, s.Charge_5
FROM slots s JOIN modal m USING (Defendant_ID) JOIN totals t USING (Defendant_ID)
WHERE s.Defendant_ID IN ({listed})"""
    )


SCREENED_DEFENDANT_TIMELINES_SQL = _timelines_sql("SELECT Defendant_ID FROM listed")
SCREENED_TIMELINES_UNCAPPED_SQL = _timelines_sql("SELECT Defendant_ID FROM scr WHERE hit_rows = 0 AND topic_rows > 0")
TIMELINE_REPORT_PAGE_SQL = f"""
WITH tl AS ({SCREENED_DEFENDANT_TIMELINES_SQL})
SELECT CAST(row_number() OVER (ORDER BY Total_Charges DESC NULLS LAST, Defendant) AS BIGINT) AS position,
  Defendant, Officer, Total_Charges, Charges
FROM tl ORDER BY position LIMIT 20"""

NORMALIZE_CHARGE_DESCRIPTIONS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT ChargeOffenseDescription, {_clean('ChargeOffenseDescription')} AS display, CAST(count(*) AS BIGINT) AS rows
FROM prepared GROUP BY ChargeOffenseDescription"""
STATUTE_DISPLAY_DESCRIPTIONS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
agg AS (
  SELECT Statute, arg_min(ChargeOffenseDescription, row_id) AS ChargeOffenseDescription,
    arg_min(Statute_Description, row_id) AS Statute_Description,
    CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants
  FROM prepared WHERE Statute IS NOT NULL GROUP BY Statute
)
SELECT Statute, ChargeOffenseDescription, Statute_Description,
  CASE WHEN ChargeOffenseDescription <> 'No Charge Description Available'
    THEN {_clean('ChargeOffenseDescription')} ELSE {_clean('Statute_Description')} END AS Display_Description,
  rows, defendants
FROM agg"""
CHARGE_TABLE_PROFILE_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT CAST(count(*) AS BIGINT) AS rows, 23 AS columns, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants,
  CAST(count(DISTINCT Statute) AS BIGINT) AS statutes
FROM prepared"""
STATUTE_CATALOG_COVERAGE_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT Statute, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants,
  min(row_id) AS first_row_id
FROM prepared WHERE Statute IS NOT NULL AND Statute NOT IN (SELECT Statute FROM statute_catalog)
GROUP BY Statute"""
STATUTE_CHAPTER_ROLLUP_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT split_part(Statute, '.', 1) AS chapter, CAST(count(*) AS BIGINT) AS charges,
  CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants, CAST(count(DISTINCT Statute) AS BIGINT) AS statutes,
  CAST(count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS family_charges
FROM prepared WHERE Statute IS NOT NULL GROUP BY 1"""

READ_CHARGE_EXTRACT_SQL = RAW_CHARGES_SQL
DUPLICATE_CHARGE_REPORT_SQL = f"""
WITH raw AS ({RAW_CHARGES_SQL})
SELECT min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS copies, max(extracted_at) AS last_extracted_at
FROM raw GROUP BY {', '.join(CHARGE_TEXT_COLUMNS)} HAVING count(*) > 1"""


def _invalid(c: str) -> str:
    if c in ("OffenseDate", "ArrestDate", "FileDate", "DispositionDate"):
        return f"{c} IS NOT NULL AND {_date(c)} IS NULL"
    if c == "Age_At_Offense":
        return f"{c} IS NOT NULL AND TRY_CAST({c} AS DOUBLE) IS NULL"
    if c == "Race_Tier_1":
        return f"{c} IS NOT NULL AND {_strip('upper(' + c + ')')} NOT IN ({', '.join(_q(k) for k in RACE_LABELS)})"
    if c == "Gender":
        return f"{c} IS NOT NULL AND {_strip('upper(' + c + ')')} NOT IN ({', '.join(_q(k) for k in GENDER_LABELS)})"
    if c == "Statute":
        return f"{c} IS NOT NULL AND {_strip(c)} = ''"
    return "false"


VALIDATE_CHARGE_EXTRACT_SQL = f"WITH raw AS ({RAW_CHARGES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {_q(c)} AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) FILTER (WHERE {_invalid(c)}) AS BIGINT) AS invalid FROM raw"
    for c in CHARGE_TEXT_COLUMNS
)

DEFENDANT_IDENTITY_VARIANTS_SQL = f"""
WITH raw AS ({RAW_CHARGES_SQL}),
k AS (
  SELECT 'ID_' || substr(sha256(Defendant || 'defendant'), 1, 8) || '_' || 'ID_' || substr(sha256(DOB || 'dob'), 1, 8) AS Defendant_ID,
    regexp_replace({_strip('upper(Defendant)')}, '{WHITESPACE_CLASS}+', ' ', 'g') AS norm_name,
    CAST(coalesce(try_strptime(DOB, '%m/%d/%Y'), try_strptime(DOB, '%Y-%m-%d')) AS DATE) AS norm_dob
  FROM raw WHERE Defendant IS NOT NULL AND DOB IS NOT NULL
),
per_key AS (SELECT norm_name, norm_dob, Defendant_ID, CAST(count(*) AS BIGINT) AS rows FROM k WHERE norm_dob IS NOT NULL GROUP BY 1, 2, 3),
g AS (
  SELECT Defendant_ID, min(Defendant_ID) OVER w AS group_id, CAST(count(*) OVER w AS BIGINT) AS keys, rows
  FROM per_key WINDOW w AS (PARTITION BY norm_name, norm_dob)
)
SELECT * FROM g WHERE keys > 1"""

RELATED_CODE_COUNTS_SQL = cohort_ctes() + "\nSELECT Statute, Unique_Defendants FROM related"
DAILY_FAMILY_COUNTS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT CAST(OffenseDate AS DATE) AS offense_day, CAST(count(*) AS BIGINT) AS charges,
  CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants
FROM prepared WHERE Is_790_07_Any AND OffenseDate IS NOT NULL GROUP BY 1"""
AMENDMENT_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT amendment_id, row_id,
    CASE WHEN action IS NULL OR upper({_strip('action')}) NOT IN ('UPDATE', 'DELETE') THEN 'unknown_action'
         WHEN row_id NOT IN (SELECT row_id FROM charge_records) THEN 'missing_row'
         WHEN upper({_strip('action')}) = 'UPDATE' AND Statute IS NULL AND ChargeOffenseDescription IS NULL
              AND DispositionDate IS NULL THEN 'empty_update' END AS reason
  FROM charge_amendments
)
SELECT * FROM c WHERE reason IS NOT NULL"""

STATUTE_COOCCURRENCE_PAIRS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
pairs AS (SELECT DISTINCT Defendant_ID, Statute FROM prepared WHERE Statute IS NOT NULL),
holders AS (SELECT Statute, CAST(count(*) AS BIGINT) AS n FROM pairs GROUP BY 1)
SELECT a.Statute AS "primary", b.Statute AS secondary, CAST(count(*) AS BIGINT) AS defendants, h.n AS primary_defendants
FROM pairs a JOIN pairs b ON a.Defendant_ID = b.Defendant_ID AND a.Statute <> b.Statute
JOIN holders h ON h.Statute = a.Statute
GROUP BY 1, 2, 4"""

CASE_RELATED_CHARGES_SQL = cohort_ctes() + f"""
SELECT Statute, CAST(count(DISTINCT CaseNumber) AS BIGINT) AS cases, CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants
FROM scoped
WHERE CaseNumber IS NOT NULL AND Statute IS NOT NULL AND NOT {_primary(DEFAULT_SELECTION)}
  AND CaseNumber IN (SELECT CaseNumber FROM prim)
GROUP BY Statute"""
FAMILY_CHARGES_BY_YEAR_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT CAST(year(OffenseDate) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS charges,
  CAST(count(DISTINCT Defendant_ID) AS BIGINT) AS defendants, CAST(count(DISTINCT Lead_Officer) AS BIGINT) AS officers
FROM prepared WHERE Is_790_07_Any AND OffenseDate IS NOT NULL GROUP BY 1"""

OFFICER_AGENCY_MIX_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
per AS (
  SELECT Lead_Officer, Lead_Agency, CAST(count(*) AS BIGINT) AS charges,
    count(*) FILTER (WHERE Is_790_07_Any) AS family
  FROM prepared GROUP BY 1, 2
),
tot AS (SELECT *, sum(charges) OVER (PARTITION BY Lead_Officer) AS officer_rows,
  sum(family) OVER (PARTITION BY Lead_Officer) AS officer_family FROM per)
SELECT Lead_Officer, Lead_Agency, charges,
  round_even(CAST(charges AS DOUBLE) / CAST(officer_rows AS DOUBLE) * 100 * 10, 0) / 10 AS share
FROM tot WHERE officer_family > 0"""
FAMILY_CHARGE_INTERVALS_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL}),
f AS (
  SELECT Defendant_ID, OffenseDate,
    lead(OffenseDate) OVER (PARTITION BY Defendant_ID ORDER BY OffenseDate, row_id) AS next_date
  FROM prepared WHERE Is_790_07_Any AND OffenseDate IS NOT NULL
),
g AS (SELECT Defendant_ID, date_diff('day', CAST(OffenseDate AS DATE), CAST(next_date AS DATE)) AS days FROM f WHERE next_date IS NOT NULL)
SELECT Defendant_ID, CAST(count(*) + 1 AS BIGINT) AS family_charges, CAST(count(*) AS BIGINT) AS intervals,
  CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days, avg(days) AS mean_days
FROM g GROUP BY 1"""

AGENCY_FAMILY_RATES_SQL = f"""
WITH prepared AS ({PREPARED_CHARGES_SQL})
SELECT Lead_Agency, CAST(year(OffenseDate) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS charges,
  CAST(count(*) FILTER (WHERE Is_790_07_Any) AS BIGINT) AS family_charges,
  round_even(CAST(count(*) FILTER (WHERE Is_790_07_Any) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 * 10, 0) / 10 AS family_share
FROM prepared WHERE OffenseDate IS NOT NULL GROUP BY 1, 2"""
