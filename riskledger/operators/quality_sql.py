"""The data-quality jobs stated in plain SQL (DuckDB dialect), for testing the Spark jobs."""

from __future__ import annotations

from riskledger.operators.stability_sql import REQUEST_REJECTS_SQL
from riskledger.sources.feeds_sql import PARSED_FEEDS_SQL

_REASONS = ("blank", "malformed", "bad_org", "excluded_org", "bad_os", "bad_step", "kept")

FILTER_FUNNEL_SQL = "SELECT source, dt, CAST(count(*) AS BIGINT) AS lines, " + ", ".join(
    f"CAST(count(*) FILTER (WHERE reason = '{r}') AS BIGINT) AS {r}" for r in _REASONS
) + f" FROM ({PARSED_FEEDS_SQL}) GROUP BY source, dt"

LATE_EVENT_COUNTS_SQL = f"""
SELECT source, dt, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE own_day < arrival) AS BIGINT) AS late,
  CAST(count(*) FILTER (WHERE own_day > arrival) AS BIGINT) AS ahead,
  CAST(count(*) FILTER (WHERE ts_ms IS NULL) AS BIGINT) AS no_time
FROM (
  SELECT source, dt, ts_ms, CAST(floor(ts_ms / 86400000.0) AS BIGINT) AS own_day,
         date_diff('day', DATE '1970-01-01', strptime(CAST(dt AS VARCHAR), '%Y%m%d')::DATE) AS arrival
  FROM ({PARSED_FEEDS_SQL}) WHERE reason = 'kept')
GROUP BY source, dt
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT source, dt, file_name, line FROM ({PARSED_FEEDS_SQL}) WHERE reason = 'malformed'
"""

REJECT_COUNTS_SQL = f"""
SELECT source, dt, 'malformed_json' AS reason, CAST(count(*) AS BIGINT) AS rejects
FROM ({PARSED_FEEDS_SQL}) WHERE reason = 'malformed' GROUP BY source, dt
UNION ALL
{REQUEST_REJECTS_SQL}
"""
