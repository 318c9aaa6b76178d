"""Disposition times: exact counts and means against plain SQL, quartiles within their rank bound."""

import math

from cohortlens.plans import quality as Q
from cohortlens.plans import reference_sql as S
from frames import duckdb_result, rows

EXACT_SQL = f"""
WITH prepared AS ({S.PREPARED_CHARGES_SQL})
SELECT Statute,
  CAST(count(date_diff('day', CAST(FileDate AS DATE), CAST(DispositionDate AS DATE))) AS BIGINT) AS disposed,
  CAST(count(*) FILTER (WHERE DispositionDate IS NULL) AS BIGINT) AS pending,
  avg(date_diff('day', CAST(FileDate AS DATE), CAST(DispositionDate AS DATE))) AS mean_days
FROM prepared WHERE Statute IS NOT NULL AND FileDate IS NOT NULL GROUP BY Statute"""

VALUES_SQL = f"""
WITH prepared AS ({S.PREPARED_CHARGES_SQL})
SELECT Statute, date_diff('day', CAST(FileDate AS DATE), CAST(DispositionDate AS DATE)) AS days
FROM prepared WHERE Statute IS NOT NULL AND FileDate IS NOT NULL AND DispositionDate IS NOT NULL"""


def test_disposition_times(spark, sf001):
    got = Q.disposition_time_by_statute(spark, sf001).toPandas()
    exact = duckdb_result(sf001, EXACT_SQL)
    cols = ["Statute", "disposed", "pending", "mean_days"]
    assert rows(got, cols) == rows(exact, cols)
    values = duckdb_result(sf001, VALUES_SQL)
    for r in got.itertuples():
        v = sorted(values[values.Statute == r.Statute].days)
        if not v:
            assert r.q50_days is None or math.isnan(r.q50_days)
            continue
        for q, x in ((0.25, r.q25_days), (0.5, r.q50_days), (0.75, r.q75_days)):
            target = max(1, math.ceil(q * len(v)))
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(v))
