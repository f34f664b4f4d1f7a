"""The legacy-compatible stability report, and the report law checker.

Neither has a plain-SQL statement. The legacy report is checked against a
brute-force Python computation of the legacy rules over a small made-up log;
the law checker must pass a correct report and flag a tampered one.
"""

from __future__ import annotations

import json

import numpy as np

from riskledger import jobs
from tests.helpers import rows_of, write_tables

STATE_SCHEMA = (
    "organization string, kind string, entity_id string, last_active_ms long, os string, "
    "is_black int, dt int"
)


def _short(uri, org, cost, extra=""):
    # Made-up log line, layout with 8 fields: field 6 holds the params JSON.
    params = '{"organization":"%s","os":"ios"%s}' % (org, extra)
    return "\t".join(["2026-11-01 10:00:00", "INFO", "api-1", "req", f"reqUri={uri}", "x",
                      f"params={params}", f"cost={cost}"])


def _long(uri, org, cost):
    # Made-up log line, layout with 9 fields: field 6 is org=, field 7 the JSON.
    params = '{"organization":"%s","os":"android"}' % org
    return "\t".join(["2026-11-01 10:00:01", "INFO", "api-2", "req", f"reqUri={uri}", "x",
                      f"org={org}", f"params={params}", f"cost={cost}"])


LINES = [
    _short("/a", "t1", "120.5"),
    _short("/a", "t1", "80.25"),
    _short("/a", "t2", "100.1"),
    _long("/a", "t2", "99.9"),
    _long("/b", "t1", "0.5"),                       # unknown endpoint: timeout 0
    _short("/b", "t3", "7", extra=',"q":"a=b"'),    # JSON with '=': cut, unparseable, skipped
    _short("/a", "t1", "33.3") + "\t",              # trailing tab
    _short("/a", "t1", "-"),                        # cost is not a number: skipped
    "health check ok",                              # not a request line
    _short("", "t1", "1"), _long("/a", "", "1"),    # empty values: skipped
    _short("/a", "t1", "1").replace("params={", "params=[{").replace("}", "}]"),  # no JSON object: skipped
]
TIMEOUTS = [("/a", 100.0), ("/a", 100.0), ("/c", 5.0)]


def _legacy_expected():
    rows = []
    for line in LINES:
        if not all(m in line for m in ("reqUri=", "cost=", '"organization":', '"os":')):
            continue
        fields = line.rstrip("\t").split("\t")
        uri = fields[4].split("=")[1]
        cost_text = fields[-1].split("=")[1]
        try:
            cost = np.float32(float(cost_text))
        except ValueError:
            continue
        field6 = fields[6].split("=")[1]
        if len(fields) <= 8:
            try:
                params = json.loads(field6)
            except ValueError:
                continue
            if not isinstance(params, dict):
                continue
            org = params.get("organization", "#")
        else:
            org = field6
        if not uri or not org:
            continue
        rows.append((uri, org, cost))
    timeouts = {u: np.float32(t) for u, t in TIMEOUTS}
    groups = {}
    for uri, org, cost in rows:
        for key in ((uri, org), (uri, "all")):
            groups.setdefault(key, []).append(cost)
    out = []
    for (uri, org), costs in groups.items():
        total = sum(float(c) for c in costs)
        mean = np.float32(float(np.float32(total)) / float(np.float32(len(costs))))
        over = sum(1 for c in costs if timeouts.get(uri, np.float32(0.0)) < c)
        out.append((uri, org, float(mean), len(costs), over))
    return out


def test_stability_report_compat_matches_the_legacy_rules(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, {
        "access_log": [(20261101, line) for line in LINES],
        "uri_timeouts": TIMEOUTS,
    })
    got = jobs.stability_report_compat(spark, folder)
    expected = spark.createDataFrame(
        _legacy_expected(),
        "URI string, organization string, avg_time_consuming double, event_cnt long, overtime_cnt long",
    )
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    by_key = {(r["URI"], r["organization"]): r for r in got.collect()}
    assert ("/b", "t3") not in by_key
    assert by_key[("/b", "t1")]["overtime_cnt"] == 1


def _state(spark):
    day_start = 1706659200000  # 2024-01-31 00:00 UTC
    rows = [
        ("t1", "smid", "d1", day_start + 10, "ios", 0),
        ("t1", "smid", "d2", day_start - 5 * 86_400_000, "android", 0),
        ("t2", "smid", "d1", day_start + 20, "ios", 0),
        ("t1", "ip", "1.1.1.1", day_start, None, 1),
        ("t2", "tokenid", "a1", day_start - 20 * 86_400_000, None, 1),
        ("t2", "phone", "555", None, None, 0),
    ]
    return spark.createDataFrame([(*r, 20240131) for r in rows], STATE_SCHEMA)


def test_both_legacy_reports_read_one_rebuilt_state(spark, data_root):
    tables = f"{data_root}/sf0.001"
    activity, risk = jobs.legacy_reports(spark, tables)
    assert activity.inputFiles() and set(activity.inputFiles()) == set(risk.inputFiles())
    assert not any("_lines" in path for path in activity.inputFiles())
    assert rows_of(activity) == rows_of(jobs.activity_report_compat(spark, tables))
