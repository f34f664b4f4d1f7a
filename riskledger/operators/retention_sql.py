"""The retention report stated in plain SQL (DuckDB dialect), for testing."""

from __future__ import annotations

from riskledger.operators.state_sql import CONVERT_STATE_SQL, ENTITY_OBSERVATIONS_SQL

RETENTION_REPORT_SQL = f"""
WITH seen AS (
  SELECT DISTINCT organization, kind, entity_id, strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM ({ENTITY_OBSERVATIONS_SQL}) WHERE kind IN ('smid', 'tokenid')
), stored AS (SELECT organization, kind, entity_id FROM ({CONVERT_STATE_SQL})
), fresh AS (
  SELECT false AS overall, organization, kind, entity_id, day FROM seen ANTI JOIN stored USING (organization, kind, entity_id)
  UNION ALL
  SELECT DISTINCT true, 'all', kind, entity_id, day FROM seen ANTI JOIN stored USING (kind, entity_id)
), dated AS (
  SELECT *, min(day) OVER (PARTITION BY overall, organization, kind, entity_id) AS cohort FROM fresh
), latest AS (
  SELECT strptime(CAST(max(dt) AS VARCHAR), '%Y%m%d')::DATE AS last_day FROM (
    SELECT dt FROM ae_lines UNION ALL SELECT dt FROM captcha_lines UNION ALL SELECT dt FROM fp_lines)
), cohorts AS (
  SELECT overall, organization, kind, cohort, count(DISTINCT entity_id) AS cohort_size FROM dated GROUP BY ALL
), grid AS (
  SELECT cohorts.*, unnest(range(0, date_diff('day', cohort, last_day) + 1)) AS after FROM cohorts, latest
)
SELECT g.organization, g.kind, CAST(strftime(g.cohort, '%Y%m%d') AS INTEGER) AS cohort_dt,
  CAST(g.after AS INTEGER) AS days_after, g.cohort_size, count(d.entity_id) AS active
FROM grid g LEFT JOIN dated d
  ON d.overall = g.overall AND d.organization = g.organization AND d.kind = g.kind
  AND d.cohort = g.cohort AND date_diff('day', d.cohort, d.day) = g.after
GROUP BY g.overall, g.organization, g.kind, g.cohort, g.after, g.cohort_size
"""
