"""Rapid device changes stated in plain SQL (DuckDB dialect), for testing."""

from __future__ import annotations

from riskledger.sources.feeds_sql import READ_AE_SQL, READ_CAPTCHA_SQL

RAPID_DEVICE_CHANGES_SQL = f"""
WITH seen AS (
  SELECT DISTINCT organization, tokenid, smid, ts_ms FROM (
    SELECT dt, organization, tokenid, smid, ts_ms FROM ({READ_AE_SQL})
    UNION ALL SELECT dt, organization, tokenid, smid, ts_ms FROM ({READ_CAPTCHA_SQL}))
  WHERE tokenid IS NOT NULL AND smid IS NOT NULL
    AND ts_ms >= epoch_ms(strptime(CAST(dt AS VARCHAR), '%Y%m%d') - INTERVAL 7 DAY)
    AND ts_ms < epoch_ms(strptime(CAST(dt AS VARCHAR), '%Y%m%d') + INTERVAL 3 DAY)
)
SELECT a.organization, a.tokenid, a.ts_ms, count(DISTINCT b.smid) AS devices
FROM seen a JOIN seen b ON a.organization = b.organization AND a.tokenid = b.tokenid
  AND b.ts_ms BETWEEN a.ts_ms - 600000 AND a.ts_ms
GROUP BY ALL HAVING count(DISTINCT b.smid) >= 2
"""
