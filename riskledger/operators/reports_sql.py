"""The reports stated in plain SQL (DuckDB dialect), for testing the Spark reports.

Each count is a plain COUNT(DISTINCT entity_id) with a filter, per tenant
(GROUP BY organization) and overall (no grouping, so the row always exists);
window starts are UTC midnights computed from the report day.
"""

from __future__ import annotations

from riskledger.config import LEGACY_PROXY_TTL_MS
from riskledger.operators.reports import (
    activity_cells,
    activity_column,
    risk_cells,
    risk_column,
)
from riskledger.operators.state_sql import (
    FEED_DAYS_SQL,
    NEWEST_SNAPSHOT_DAY_SQL,
    STATE_AS_OF_SQL,
    rebuild,
    states_of_every_day,
)
from riskledger.sources.feeds_sql import LAST_FEED_DAY_SQL

_DAYS = {"1d": 1, "7d": 7, "30d": 30}


def _start(window: str, day_col: str, extra: int = 0) -> str:
    n = _DAYS[window] - 1 + extra
    return (f"((date_diff('day', DATE '1970-01-01', strptime(CAST({day_col} AS VARCHAR), '%Y%m%d')::DATE)"
            f" - {n}) * 86400000)")


def _filter(metric: str, window: str, day_col: str, extra: int = 0) -> str:
    if metric == "android":
        cond = "kind = 'smid' AND os = 'android'"
    elif metric == "ios":
        cond = "kind = 'smid' AND os = 'ios'"
    else:
        cond = f"kind = '{metric}'"
    if window != "total":
        cond += f" AND last_active_ms >= {_start(window, day_col, extra)}"
    return cond


def _counts(cells, name, day_col, extra=0, empty_as_null=False) -> str:
    out = []
    for m, w in cells:
        c = f"COUNT(DISTINCT entity_id) FILTER (WHERE {_filter(m, w, day_col, extra)})"
        if empty_as_null:
            c = f"NULLIF({c}, 0)"
        out.append(f"CAST({c} AS BIGINT) AS {name(m, w)}")
    return ",\n  ".join(out)


def report(state_sql: str, risk: bool, day_sql: str, overall_extra: int = 0,
           empty_as_null: bool = False) -> str:
    """Tenant rows plus the 'all' row for one report day over a state query."""
    cells, name = (risk_cells(), risk_column) if risk else (activity_cells(), activity_column)
    where = "WHERE is_black = 1 AND kind IN ('tokenid', 'ip', 'phone')" if risk else ""
    return f"""
WITH st AS (SELECT *, {day_sql} AS report_day FROM ({state_sql}) {where})
SELECT organization,
  {_counts(cells, name, 'report_day', 0, empty_as_null)},
  CAST(any_value(report_day) AS INTEGER) AS date
FROM st GROUP BY organization
UNION ALL
SELECT 'all' AS organization,
  {_counts(cells, name, f'({day_sql})', overall_extra, empty_as_null)},
  CAST({day_sql} AS INTEGER) AS date
FROM st
"""


def series(states_sql: str, risk: bool) -> str:
    """Reports of every day of a state series (one snapshot per dt)."""
    cells, name = (risk_cells(), risk_column) if risk else (activity_cells(), activity_column)
    where = "AND is_black = 1 AND kind IN ('tokenid', 'ip', 'phone')" if risk else ""
    return f"""
WITH st AS (SELECT * FROM ({states_sql})),
run AS (SELECT CAST(dt AS INTEGER) AS day FROM ({FEED_DAYS_SQL}))
SELECT organization, {_counts(cells, name, 'dt')}, CAST(dt AS INTEGER) AS date
FROM st WHERE 1 = 1 {where} GROUP BY organization, dt
UNION ALL
SELECT 'all', {_counts(cells, name, 'r.day')}, r.day AS date
FROM run r LEFT JOIN (SELECT * FROM st WHERE 1 = 1 {where}) s ON s.dt = r.day
GROUP BY r.day
"""


ACTIVITY_REPORT_SQL = report(STATE_AS_OF_SQL, False, NEWEST_SNAPSHOT_DAY_SQL)
RISK_REPORT_SQL = report(STATE_AS_OF_SQL, True, NEWEST_SNAPSHOT_DAY_SQL)


def window(risk: bool, win: str) -> str:
    metrics = ("ip", "phone", "tokenid") if risk else ("smid", "ip", "phone", "android", "ios", "tokenid")
    name = risk_column if risk else activity_column
    full = RISK_REPORT_SQL if risk else ACTIVITY_REPORT_SQL
    cols = ", ".join(f"{name(m, win)} AS {m}" for m in metrics)
    return f"SELECT organization, '{win}' AS window, {cols}, date FROM ({full})"


ACTIVITY_WINDOW_SQL = window(False, "7d")
RISK_WINDOW_SQL = window(True, "7d")

FLAGGED_ENTITY_LIST_SQL = f"""
SELECT organization, kind, entity_id, last_active_ms FROM ({STATE_AS_OF_SQL})
WHERE is_black = 1 AND kind IN ('tokenid', 'ip', 'phone')
  AND last_active_ms >= {_start('30d', NEWEST_SNAPSHOT_DAY_SQL)}
"""

_LEGACY_STATE = rebuild(LAST_FEED_DAY_SQL, LEGACY_PROXY_TTL_MS, keep_captcha_placeholders=True)

ACTIVITY_REPORT_COMPAT_SQL = report(_LEGACY_STATE, False, LAST_FEED_DAY_SQL, empty_as_null=True)
RISK_REPORT_COMPAT_SQL = report(_LEGACY_STATE, True, LAST_FEED_DAY_SQL, overall_extra=1,
                                empty_as_null=True)
RISK_REPORT_ANY_FLAG_SQL = report(rebuild(LAST_FEED_DAY_SQL, any_flag=True), True, LAST_FEED_DAY_SQL)

ACTIVITY_REPORT_SERIES_SQL = series(states_of_every_day(), False)
RISK_REPORT_SERIES_SQL = series(states_of_every_day(), True)
