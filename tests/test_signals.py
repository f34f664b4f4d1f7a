"""Cross-tenant identifiers and latency percentiles.

Percentiles are approximate by design (bounded memory per group); they are
checked against a brute-force ranking of the same values: each result must
be an observed latency whose rank is within n / accuracy of the exact rank.
"""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.operators.signals import shared_identifiers
from riskledger.operators.stability import (
    LATENCY_PERCENTILES,
    latency_percentiles,
    stability_rows,
)
from tests.helpers import rows_of

STATE_SCHEMA = (
    "organization string, kind string, entity_id string, last_active_ms long, os string, "
    "is_black int, dt int"
)
DAY = 20240131
DAY_START = 1706659200000  # 2024-01-31 00:00 UTC


def _rank_ok(values: list[float], p: float, got: float, accuracy: int) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    at_most = sum(1 for v in ordered if v <= got)
    below = sum(1 for v in ordered if v < got)
    target = p * n
    slack = n / accuracy + 1
    return got in ordered and below - slack <= target <= at_most + slack


def test_percentiles_match_brute_force_with_a_hot_endpoint(spark):
    rng = random.Random(7)
    rows = []
    # One endpoint carries most of the traffic, with a heavy tail.
    for i in range(20000):
        cost = rng.lognormvariate(5, 0.6) * (100 if i % 997 == 0 else 1)
        rows.append(("/hot", f"t{i % 3}", round(cost, 1)))
    for i in range(300):
        rows.append(("/cold", "t1", float(i)))
    rows.append(("/cold", "t1", None))  # a request without a latency: counted, not ranked
    requests = spark.createDataFrame(rows, "uri string, organization string, cost double")
    accuracy = 1000
    result = {(r["URI"], r["organization"]): r for r in latency_percentiles(requests, accuracy).collect()}
    groups = {}
    for uri, org, cost in rows:
        for key in ((uri, org), (uri, "all")):
            groups.setdefault(key, []).append(cost)
    assert set(result) == set(groups)
    for key, costs in groups.items():
        row = result[key]
        timed = [c for c in costs if c is not None]
        assert row["event_cnt"] == len(costs) and row["timed_cnt"] == len(timed)
        assert row["max_time_consuming"] == max(timed)
        for p in LATENCY_PERCENTILES:
            got = row[f"p{round(p * 100)}_time_consuming"]
            assert _rank_ok(timed, p, got, accuracy), (key, p, got)


def test_percentiles_of_a_small_group_are_exact(spark):
    requests = spark.createDataFrame(
        [("/a", "t1", float(v)) for v in range(1, 101)], "uri string, organization string, cost double"
    )
    row = latency_percentiles(requests).where(F.col("organization") == "t1").first()
    assert (row["p50_time_consuming"], row["p95_time_consuming"], row["p99_time_consuming"]) == (50.0, 95.0, 99.0)


def test_percentiles_of_odd_log_are_ordered_and_count_like_the_report(spark, data_root):
    tables = os.path.join(data_root, "odd")
    pct = jobs.stability_latency_percentiles(spark, tables)
    bad = pct.where(
        ~((F.col("p50_time_consuming") <= F.col("p95_time_consuming"))
          & (F.col("p95_time_consuming") <= F.col("p99_time_consuming"))
          & (F.col("p99_time_consuming") <= F.col("max_time_consuming")))
    )
    assert bad.count() == 0
    # Every request counts once per group, exactly as in the stability report.
    # (A tenant named like the overall label keeps its own row, so compare as
    # multisets rather than by key.)
    requests = jobs.read_requests(spark, tables).withColumn("is_overtime", F.lit(0))
    report = stability_rows(requests).drop("_overall")
    cols = ["URI", "organization", "event_cnt"]
    assert rows_of(report.select(*cols)) == rows_of(pct.select(*cols))


def _state(spark, rows):
    return spark.createDataFrame([(*r, DAY) for r in rows], STATE_SCHEMA)


def test_shared_identifiers_count_tenants_active_in_the_window(spark):
    state = _state(spark, [
        ("t1", "smid", "emu", DAY_START + 5, "android", 0),
        ("t2", "smid", "emu", DAY_START - 3 * 86_400_000, "android", 0),
        ("t3", "smid", "emu", DAY_START - 40 * 86_400_000, "ios", 0),  # outside 30 days
        ("t1", "ip", "1.2.3.4", DAY_START, None, 1),
        ("t2", "ip", "1.2.3.4", DAY_START, None, 0),
        ("t1", "phone", "555", DAY_START, None, 0),           # one tenant only
        ("t1", "tokenid", "acct", DAY_START, None, 0),        # accounts are not shared ids
        ("t2", "tokenid", "acct", DAY_START, None, 0),
        ("t1", "ip", "9.9.9.9", None, None, 0),               # never active: only in total
        ("t2", "ip", "9.9.9.9", None, None, 0),
    ])
    got = {(r["kind"], r["entity_id"]): r for r in shared_identifiers(state, DAY).collect()}
    assert set(got) == {("smid", "emu"), ("ip", "1.2.3.4")}
    assert got[("smid", "emu")]["tenant_count"] == 2
    assert got[("ip", "1.2.3.4")]["flagged_tenant_count"] == 1
    assert got[("smid", "emu")]["last_active_ms"] == DAY_START + 5
    total = {(r["kind"], r["entity_id"]): r["tenant_count"]
             for r in shared_identifiers(state, DAY, window="total").collect()}
    assert total == {("smid", "emu"): 3, ("ip", "1.2.3.4"): 2, ("ip", "9.9.9.9"): 2}
    one_day = shared_identifiers(state, DAY, window="1d").collect()
    assert {(r["kind"], r["entity_id"]) for r in one_day} == {("ip", "1.2.3.4")}
