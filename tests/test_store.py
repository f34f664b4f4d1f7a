"""Snapshot store and the single-day merge.

A stored day is a table bucketed by the state key; the merge of the next day
joins it on that key, so the stored state must be read in place (no shuffle)
and the join must give exactly what the union-based merge gives.
"""

from __future__ import annotations

import os

from riskledger import jobs
from riskledger.operators.state import daily_delta, merge_day, merge_state
from tests.helpers import rows_of

STATE_SCHEMA = (
    "organization string, kind string, entity_id string, last_active_ms long, os string, "
    "is_black int, dt int"
)
OBS_SCHEMA = (
    "dt int, source string, organization string, kind string, entity_id string, ts_ms long, "
    "os string, is_black int"
)


def assert_same_rows(got, expected) -> None:
    cols = expected.columns
    assert rows_of(got.select(*cols)) == rows_of(expected.select(*cols))


def _exchanges(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    return final.count("Exchange hashpartitioning")


def test_merge_day_equals_union_merge(spark):
    previous = spark.createDataFrame([
        ("t1", "smid", "d1", 100, None, 0, 20240101),      # stored OS missing: today's fills it
        ("t1", "smid", "d2", 100, "android", 0, 20240101),  # stored OS wins over today's
        ("t1", "tokenid", "a1", 100, None, 1, 20240101),    # stored flag never clears
        ("t2", "ip", "9.9.9.9", None, None, 0, 20240101),   # stored without a time
        ("t2", "phone", "777", 300, None, 0, 20240101),     # not seen today
    ], STATE_SCHEMA)
    obs = spark.createDataFrame([
        (20240102, "ae", "t1", "smid", "d1", 200, "ios", 0),
        (20240102, "ae", "t1", "smid", "d2", 50, "ios", 0),
        (20240102, "ae", "t1", "tokenid", "a1", 250, None, 0),
        (20240102, "ae", "t2", "ip", "9.9.9.9", 150, None, 1),
        (20240102, "fp", "t3", "smid", "d9", None, "android", 0),  # new key, no time
    ], OBS_SCHEMA)
    delta = daily_delta(obs)
    joined = merge_day(previous, delta, 20240102)
    assert_same_rows(joined, merge_state(previous, delta, 20240102))
    got = {r["entity_id"]: r for r in joined.collect()}
    assert got["d1"]["os"] == "ios" and got["d1"]["last_active_ms"] == 200
    assert got["d2"]["os"] == "android" and got["d2"]["last_active_ms"] == 100
    assert got["a1"]["is_black"] == 1
    assert got["9.9.9.9"]["is_black"] == 1 and got["9.9.9.9"]["last_active_ms"] == 150
    assert got["d9"]["last_active_ms"] is None and got["d9"]["os"] == "android"


def test_advance_state_of_odd_tables_equals_union_merge(spark, data_root):
    tables = os.path.join(data_root, "odd")
    previous = jobs.stored_state(spark, tables)
    day = jobs.feed_days(spark, tables)[0]
    delta = daily_delta(jobs.observations(spark, tables, day))
    assert_same_rows(merge_day(previous, delta, day), merge_state(previous, delta, day))
