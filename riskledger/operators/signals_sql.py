"""The cross-tenant signals stated in plain SQL (DuckDB dialect), for testing."""

from __future__ import annotations

from riskledger.operators.reports_sql import _start
from riskledger.operators.state_sql import NEWEST_SNAPSHOT_DAY_SQL, STATE_AS_OF_SQL

# Devices, IPs and phones active in the 30 days up to the newest snapshot
# under two or more tenants.
SHARED_IDENTIFIERS_SQL = f"""
SELECT kind, entity_id,
  CAST(count(*) AS BIGINT) AS tenant_count,
  CAST(count(*) FILTER (WHERE is_black = 1) AS BIGINT) AS flagged_tenant_count,
  max(last_active_ms) AS last_active_ms,
  '30d' AS window,
  CAST({NEWEST_SNAPSHOT_DAY_SQL} AS INTEGER) AS date
FROM ({STATE_AS_OF_SQL})
WHERE kind IN ('smid', 'ip', 'phone')
  AND last_active_ms >= {_start('30d', NEWEST_SNAPSHOT_DAY_SQL)}
GROUP BY kind, entity_id
HAVING count(*) >= 2
"""
