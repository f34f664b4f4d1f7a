"""The access-log jobs stated in plain SQL (DuckDB dialect), for testing the Spark jobs."""

from __future__ import annotations

PARSED_REQUESTS_SQL = """
SELECT dt, line, uri, cost,
  CASE WHEN n <= 8 THEN CASE WHEN json_ok THEN coalesce(json_extract_string(CASE WHEN json_ok THEN f6 ELSE '{}' END, '$.organization'), '#') END
       ELSE f6 END AS organization,
  CASE WHEN cost IS NULL THEN 'bad_cost' WHEN n <= 8 AND NOT json_ok THEN 'bad_json' ELSE 'ok' END
    AS reason
FROM (
  SELECT *, coalesce(json_valid(f6), false) AS json_ok,
    CASE WHEN TRY_CAST(cost_text AS DECIMAL(38, 10)) IS NOT NULL THEN TRY_CAST(cost_text AS DOUBLE) END
      AS cost
  FROM (
    SELECT dt, line, len(f) AS n,
      CASE WHEN len(f) >= 5 AND contains(f[5], '=') THEN substr(f[5], strpos(f[5], '=') + 1) END AS uri,
      CASE WHEN contains(f[len(f)], '=') THEN substr(f[len(f)], strpos(f[len(f)], '=') + 1) END
        AS cost_text,
      CASE WHEN len(f) >= 7 AND contains(f[7], '=') THEN substr(f[7], strpos(f[7], '=') + 1) END AS f6
    FROM (
      SELECT dt, line, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
      FROM access_log
      WHERE contains(line, 'reqUri=') AND contains(line, 'cost=')
        AND contains(line, '"organization":') AND contains(line, '"os":'))))
"""

READ_REQUESTS_SQL = f"""
SELECT dt, uri, organization, cost FROM ({PARSED_REQUESTS_SQL})
WHERE reason = 'ok' AND uri IS NOT NULL
"""

READ_THRESHOLDS_SQL = "SELECT DISTINCT uri, CAST(timeout AS DOUBLE) AS timeout FROM uri_timeouts"

FLAG_OVERTIME_SQL = f"""
SELECT r.dt, r.uri, r.organization, r.cost, coalesce(t.timeout, 0.0) AS timeout,
       CASE WHEN r.cost > coalesce(t.timeout, 0.0) THEN 1 ELSE 0 END AS is_overtime
FROM ({READ_REQUESTS_SQL}) r LEFT JOIN ({READ_THRESHOLDS_SQL}) t ON r.uri = t.uri
"""


def _report(by_day: bool) -> str:
    day = "dt, " if by_day else ""
    return f"""
SELECT {day}uri AS URI, organization, avg(cost) AS avg_time_consuming,
       CAST(count(*) AS BIGINT) AS event_cnt,
       CAST(count(*) FILTER (WHERE is_overtime = 1) AS BIGINT) AS overtime_cnt
FROM ({FLAG_OVERTIME_SQL}) GROUP BY {day}uri, organization
UNION ALL
SELECT {day}uri AS URI, 'all' AS organization, avg(cost),
       CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE is_overtime = 1) AS BIGINT)
FROM ({FLAG_OVERTIME_SQL}) GROUP BY {day}uri
"""


STABILITY_REPORT_SQL = _report(False)
STABILITY_REPORT_BY_DAY_SQL = _report(True)

UNMATCHED_ENDPOINTS_SQL = f"""
SELECT uri, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT organization) AS BIGINT) AS tenants, max(cost) AS max_cost
FROM ({READ_REQUESTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM uri_timeouts t WHERE t.uri = r.uri)
GROUP BY uri
"""

EXTRACT_REQUEST_LOG_SQL = """
SELECT dt, line FROM access_log
WHERE contains(line, 'reqUri=') AND contains(line, 'cost=')
  AND contains(line, '"organization":') AND contains(line, '"os":')
"""

REQUEST_REJECTS_SQL = f"""
SELECT 'access_log' AS source, dt, reason, CAST(count(*) AS BIGINT) AS rejects
FROM ({PARSED_REQUESTS_SQL})
WHERE reason <> 'ok' AND NOT regexp_full_match(line, '\\s*')
GROUP BY dt, reason
"""
