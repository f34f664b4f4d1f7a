"""Rules of the state and the reports on small hand-built inputs.

All identifiers, tenants and events below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.config import DEFAULT, LEGACY_PROXY_TTL_MS
from riskledger.operators import reports, stability
from riskledger.operators.observations import entity_observations
from riskledger.operators.state import daily_delta, merge_state
from riskledger.plans.daily import DailyJob, SnapshotGapError
from riskledger.sources.feeds import kept_events, parse_feed_lines
from tests.helpers import by_org, feed_line, write_tables

DAY = 86_400_000
GOLDEN = DEFAULT.with_(excluded_orgs=("org_excluded",))


def ms(text: str) -> int:
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def day_of(text: str) -> int:
    return int(text[:10].replace("-", ""))


def ae(org, when, os, smid=None, tok=None, ip=None, phone=None, score=None, proxy_age=None,
       phone_flag=None):
    ts = ms(when)
    features = {"profile.smid": smid, "profile.smid_os": os}
    if score is not None:
        features["profile.token_score_v1"] = score
    if proxy_age is not None:
        features["profile.proxyip"] = 1
        features["profile.proxyip_catch_time"] = ts - proxy_age * DAY
    if phone is not None:
        features["profile.phone"] = phone
    if phone_flag is not None:
        features["profile.phone_i_histo_black"] = phone_flag
    data = {k: v for k, v in (("tokenId", tok), ("ip", ip)) if v is not None}
    doc = {"organization": org, "timestamp": ts, "data": data, "features": features}
    return feed_line(day_of(when), "ae", doc)


def captcha(org, when, os, step, smid=None, tok=None, ip=None, container="feature"):
    box = {"profile.smid": smid, "captcha.os": os}
    if tok is not None:
        box["data.tokenId"] = tok
    if ip is not None:
        box["data.ip"] = ip
    doc = {"organization": org, "timestamp": ms(when), "step": step, container: box}
    return feed_line(day_of(when), "captcha", doc)


def fp(org, when, os, smid=None, ip=None):
    doc = {"org": org, "t": ms(when) // 1000, "smid": smid, "ip": ip, "data": {"os": os}}
    return feed_line(day_of(when), "fp", doc)


# The thirteen golden events: report date 2024-02-25.
GOLDEN_FEEDS = {
    "ae_lines": [
        ae("A", "2024-01-10 12:00", "android", "d1", "t1", "i1", "p1", 700, phone_flag=0),
        ae("A", "2024-02-25 00:00", "ios", "d1", "t1", "i1", score=699),
        ae("A", "2024-02-25 08:00", "ios", "d2", "t2", "i2", "p2", 900, proxy_age=20, phone_flag=1),
        ae("B", "2024-02-18 23:59", "android", "d3", "t3", "i4", "p1", 800, proxy_age=60, phone_flag=0),
        ae("B", "2024-02-24 23:59", "ios", "d4", "t4", "i5", "p3", 750, proxy_age=5, phone_flag=1),
        ae("C", "2024-01-26 23:59", "android", "d5", "#", "null", "None", 999),
        ae("A", "2024-02-25 10:00", "web", "d9", "t9", "i9", "p9", 999, phone_flag=1),
        ae("org_excluded", "2024-02-25 10:00", "ios", "d9", "t9", "i9", "p9", 999, phone_flag=1),
        ae("A", "2024-02-26 00:00", "android", "d7", "t7", "i7", "p7", 999, phone_flag=0),
    ],
    "captcha_lines": [
        captcha("A", "2024-02-25 09:00", "ios", "sverify", "d2", "t2", "i3"),
        captcha("B", "2024-01-27 00:00", "android", "sverify", "d6"),
        captcha("A", "2024-02-25 10:00", "ios", "fverify", "d9", "t9", "i9"),
    ],
    "fp_lines": [fp("B", "2024-02-19 00:00", "android", "d1", "i1")],
}

ACTIVITY = {
    "A": {"smid": (2, 2, 2, 2), "android": (1, 1, 1, 1), "ios": (1, 1, 1, 1),
          "tokenid": (2, 2, 2, 2), "ip": (3, 3, 3, 3), "phone": (1, 1, 1, 2)},
    "B": {"smid": (0, 2, 4, 4), "android": (0, 1, 3, 3), "ios": (0, 1, 1, 1),
          "tokenid": (0, 1, 2, 2), "ip": (0, 2, 3, 3), "phone": (0, 1, 2, 2)},
    "C": {"smid": (0, 0, 0, 1), "android": (0, 0, 0, 1), "ios": (0, 0, 0, 0),
          "tokenid": (0, 0, 0, 0), "ip": (0, 0, 0, 0), "phone": (0, 0, 0, 0)},
    "all": {"smid": (2, 3, 5, 6), "android": (1, 1, 3, 4), "ios": (1, 2, 2, 2),
            "tokenid": (2, 3, 4, 4), "ip": (3, 4, 5, 5), "phone": (1, 2, 3, 3)},
}
RISK = {
    "A": {"tokenid": (1, 1, 1, 1), "ip": (1, 1, 1, 1), "phone": (1, 1, 1, 1)},
    "B": {"tokenid": (0, 1, 2, 2), "ip": (0, 1, 1, 1), "phone": (0, 1, 1, 1)},
    "all": {"tokenid": (1, 2, 3, 3), "ip": (1, 2, 2, 2), "phone": (1, 2, 2, 2)},
}


def _cells(row, column, metrics):
    return {m: tuple(row[column(m, w)] for w in reports.WINDOWS) for m in metrics}


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_FEEDS)


def _golden(spark, golden_dir, settings):
    state = jobs.rebuild_state(spark, golden_dir, 20240225, settings)
    activity = by_org(reports.activity_report(state, 20240225, settings))
    risk = by_org(reports.risk_report(state, 20240225, settings))
    return activity, risk


def test_golden_reports(spark, golden_dir):
    activity, risk = _golden(spark, golden_dir, GOLDEN)
    assert set(activity) == {"A", "B", "C", "all"}
    for org, want in ACTIVITY.items():
        assert _cells(activity[org], reports.activity_column, want) == want, org
    assert set(risk) == {"A", "B", "all"}
    for org, want in RISK.items():
        assert _cells(risk[org], reports.risk_column, want) == want, org
    assert {r["date"] for r in activity.values()} == {20240225}


def test_golden_any_flag(spark, golden_dir):
    _, risk = _golden(spark, golden_dir, GOLDEN.with_(daily_flag="any"))
    assert _cells(risk["A"], reports.risk_column, ["tokenid"]) == {"tokenid": (2, 2, 2, 2)}
    assert _cells(risk["all"], reports.risk_column, ["tokenid"]) == {"tokenid": (2, 3, 4, 4)}


def test_golden_legacy_windows_and_proxy_age(spark, golden_dir):
    legacy = GOLDEN.with_(proxy_ttl_ms=LEGACY_PROXY_TTL_MS, overall_extra_days=1)
    _, risk = _golden(spark, golden_dir, legacy)
    assert _cells(risk["A"], reports.risk_column, ["ip"]) == {"ip": (0, 0, 0, 0)}
    assert _cells(risk["all"], reports.risk_column, RISK["all"]) == {
        "ip": (1, 1, 1, 1), "tokenid": (2, 3, 3, 3), "phone": (2, 2, 2, 2)}


def _state(spark, rows):
    return spark.createDataFrame(
        rows, "organization string, kind string, entity_id string, last_active_ms long, os string, "
              "is_black int, dt int")


D = 20240225
TODAY = ms("2024-02-25 12:00")


def test_overall_risk_needs_flag_and_recency_on_one_row(spark):
    state = _state(spark, [
        ("A", "ip", "i1", TODAY - 40 * DAY, None, 1, D),
        ("B", "ip", "i1", TODAY, None, 0, D),
    ])
    risk = by_org(reports.risk_report(state, D))
    assert _cells(risk["all"], reports.risk_column, ["ip"]) == {"ip": (0, 0, 0, 1)}


def test_device_with_two_os_counts_under_both_overall(spark):
    state = _state(spark, [
        ("A", "smid", "d1", TODAY, "android", 0, D),
        ("B", "smid", "d1", TODAY, "ios", 0, D),
    ])
    overall = by_org(reports.activity_report(state, D))["all"]
    assert _cells(overall, reports.activity_column, ["smid", "android", "ios"]) == {
        "smid": (1, 1, 1, 1), "android": (1, 1, 1, 1), "ios": (1, 1, 1, 1)}


def test_empty_inputs_still_give_one_overall_row(spark):
    empty = _state(spark, [])
    for report in (reports.activity_report(empty, D), reports.risk_report(empty, D)):
        rows = report.collect()
        assert len(rows) == 1 and rows[0]["organization"] == "all"
        assert all(v == 0 for k, v in rows[0].asDict().items() if k not in ("organization", "date"))
    only_ios = _state(spark, [("A", "smid", "d1", TODAY, "ios", 0, D)])
    assert [r["organization"] for r in reports.risk_report(only_ios, D).collect()] == ["all"]


def test_tenant_named_all_keeps_its_own_row(spark):
    state = _state(spark, [("all", "ip", "i1", TODAY, None, 1, D), ("B", "ip", "i2", TODAY, None, 1, D)])
    rows = reports.risk_report(state, D).collect()
    assert sorted((r["organization"], r["i_black_ip_cnt_per_org_total"]) for r in rows) == [
        ("B", 1), ("all", 1), ("all", 2)]


def test_empty_as_null(spark):
    state = _state(spark, [("A", "smid", "d1", TODAY - 3 * DAY, "ios", 0, D)])
    row = by_org(reports.activity_report(state, D, DEFAULT.with_(empty_as_null=True)))["A"]
    assert row["i_smid_cnt_per_org_1d"] is None and row["i_smid_cnt_per_org_7d"] == 1


def _parse(spark, feeds):
    lines = []
    for source, rows in feeds.items():
        lines += [(source, d, f, line) for d, f, line in rows]
    df = spark.createDataFrame(lines, "source string, dt int, file_name string, line string")
    return parse_feed_lines(df)


def test_late_flagged_event_sets_flag_but_not_time(spark):
    previous = _state(spark, [("A", "tokenid", "t1", TODAY, None, 0, D)])
    parsed = _parse(spark, {"ae": [ae("A", "2024-02-20 12:00", "ios", tok="t1", score=900)]})
    obs = entity_observations(kept_events(parsed))
    row = merge_state(previous, daily_delta(obs), 20240226).where(F.col("kind") == "tokenid").first()
    assert (row["last_active_ms"], row["is_black"]) == (TODAY, 1)


def test_proxy_age_rules(spark):
    ahead = ae("A", "2024-02-25 12:00", "ios", ip="i1", proxy_age=-3)
    missing = feed_line(D, "ae", {"organization": "A", "timestamp": TODAY, "data": {"ip": "i2"},
                                  "features": {"profile.smid_os": "ios", "profile.proxyip": 1}})
    obs = entity_observations(kept_events(_parse(spark, {"ae": [ahead, missing]})))
    flags = {r["entity_id"]: r["is_black"] for r in obs.where(F.col("kind") == "ip").collect()}
    assert flags == {"i1": 1, "i2": 0}


def test_same_time_prefers_flag_and_untimed_key_counts_in_total_only(spark):
    same = [
        ae("A", "2024-02-25 12:00", "ios", tok="t1", score=100),
        ae("A", "2024-02-25 12:00", "ios", tok="t1", score=900),
    ]
    untimed = feed_line(D, "ae", {"organization": "A", "data": {"tokenId": "t2"},
                                  "features": {"profile.smid_os": "ios"}})
    obs = entity_observations(kept_events(_parse(spark, {"ae": same + [untimed]})))
    delta = {r["entity_id"]: r for r in daily_delta(obs).where(F.col("kind") == "tokenid").collect()}
    assert delta["t1"]["is_black"] == 1 and delta["t2"]["ts_ms"] is None
    state = merge_state(_state(spark, []), daily_delta(obs), D)
    row = by_org(reports.activity_report(state, D))["A"]
    assert _cells(row, reports.activity_column, ["tokenid"]) == {"tokenid": (1, 1, 1, 2)}


def test_captcha_container_may_be_named_features(spark):
    one = captcha("A", "2024-02-25 12:00", "ios", "sverify", "d1", "t1", "i1")
    other = captcha("A", "2024-02-25 12:00", "ios", "sverify", "d1", "t1", "i1", container="features")
    rows = kept_events(_parse(spark, {"captcha": [one, other]})).select("smid", "tokenid", "ip").collect()
    assert [tuple(r) for r in rows] == [("d1", "t1", "i1")] * 2


def test_phone_flag_values(spark):
    lines = []
    for i, flag in enumerate([1, "1", 2, None]):
        features = {"profile.smid_os": "ios", "profile.phone": f"p{i}"}
        if flag is not None:
            features["profile.phone_i_histo_black"] = flag
        lines.append(feed_line(D, "ae", {"organization": "A", "timestamp": TODAY, "features": features}))
    obs = entity_observations(kept_events(_parse(spark, {"ae": lines})))
    flags = {r["entity_id"]: r["is_black"] for r in obs.where(F.col("kind") == "phone").collect()}
    assert flags == {"p0": 1, "p1": 1, "p2": 0, "p3": 0}


def test_numbers_as_strings_and_decimals(spark):
    doc = {"organization": "A", "timestamp": str(TODAY), "data": {"tokenId": "t1"},
           "features": {"profile.smid_os": "ios", "profile.token_score_v1": "700.5"}}
    low = {"organization": "A", "timestamp": TODAY, "data": {"tokenId": "t2"},
           "features": {"profile.smid_os": "ios", "profile.token_score_v1": 699.9}}
    bad = {"organization": "A", "timestamp": "n/a", "data": {"tokenId": "t3"},
           "features": {"profile.smid_os": "ios", "profile.token_score_v1": "NaN"}}
    events = kept_events(_parse(spark, {"ae": [feed_line(D, "ae", d) for d in (doc, low, bad)]}))
    got = {r["tokenid"]: (r["ts_ms"], r["score"]) for r in events.collect()}
    assert got == {"t1": (TODAY, 700), "t2": (TODAY, 699), "t3": (None, None)}


def test_bad_lines_are_counted_and_blank_lines_ignored(spark):
    # A truncated line and a blank line, made up for the test.
    lines = [(D, "ae-0.jsonl", '{"organization":"A","timest'), (D, "ae-0.jsonl", "   ")]
    parsed = _parse(spark, {"ae": lines})
    assert sorted(r["reason"] for r in parsed.collect()) == ["blank", "malformed"]


def test_rerun_is_identical_and_gaps_fail(spark, golden_dir, scratch_dir):
    job = DailyJob(spark, golden_dir, scratch_dir, jobs.stored_state(spark, golden_dir, GOLDEN), GOLDEN)
    first = sorted(job.run_day(20240110, allow_gap=True).collect())
    second = sorted(job.run_day(20240110, allow_gap=True).collect())
    assert first == second and len(first) == len({(r[0], r[1], r[2]) for r in first})
    with pytest.raises(SnapshotGapError):
        job.run_day(20240120)
    assert job.run_day(20240120, allow_gap=True).count() == len(first)


def _log(spark, lines):
    return spark.createDataFrame([(D, line) for line in lines], "dt int, line string")


def test_stability_report_example(spark):
    # Made-up access-log lines in both layouts.
    lines = [
        "x\tx\tx\tx\treqUri=/api/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\"}\tcost=500",
        "x\tx\tx\tx\treqUri=/api/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\"}\tcost=700",
        "x\tx\tx\tx\treqUri=/api/a\tx\torg=B\tparams={\"organization\":\"ignored\",\"os\":\"web\"}\tcost=300",
        "x\tx\tx\tx\treqUri=/api/new\tx\tparams={\"organization\":\"B\",\"os\":\"ios\"}\tcost=1",
        "x\tx\tx\tx\treqUri=/api/a\tx\tparams={\"organization\":\"A\"}\tcost=900",
    ]
    thresholds = stability.read_thresholds(spark.createDataFrame([("/api/a", 500.0)], "uri string, timeout double"))
    flagged = stability.flag_overtime(stability.read_requests(_log(spark, lines)), thresholds)
    got = sorted(tuple(r) for r in stability.stability_report(flagged).collect())
    assert got == [
        ("/api/a", "A", 600.0, 2, 1), ("/api/a", "B", 300.0, 1, 0), ("/api/a", "all", 500.0, 3, 1),
        ("/api/new", "B", 1.0, 1, 1), ("/api/new", "all", 1.0, 1, 1),
    ]


def test_log_fields_with_equals_and_trailing_tab(spark):
    lines = [
        "x\tx\tx\tx\treqUri=/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\",\"ref\":\"a=b\"}\tcost=5\t",
        "x\tx\tx\tx\treqUri=/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\"}\tcost=-",
    ]
    parsed = stability.parse_request_lines(_log(spark, lines)).collect()
    got = {r["reason"]: (r["uri"], r["organization"], r["cost"]) for r in parsed}
    assert got == {"ok": ("/a", "A", 5.0), "bad_cost": ("/a", "A", None)}


def test_field_values_are_cut_without_a_search_pattern(spark):
    # A made-up line whose path holds '=' and letters of several bytes.
    line = 't\tINFO\tgw\tid\treqUri=/é=ü=\tstatus=200\tparams={"organization":"Ä=1","os":"ios"}\tcost=5'
    requests = stability.read_requests(spark.createDataFrame([(D, line)], "dt int, line string"))
    assert [tuple(r) for r in requests.collect()] == [(D, "/é=ü=", "Ä=1", 5.0)]
    assert "regexp_extract" not in requests._jdf.queryExecution().optimizedPlan().toString()


def test_conflicting_timeouts_fail(spark):
    t = spark.createDataFrame([("/a", 1.0), ("/a", 1.0), ("/a", 2.0)], "uri string, timeout double")
    with pytest.raises(ValueError, match="conflicting"):
        stability.read_thresholds(t)
    ok = stability.read_thresholds(spark.createDataFrame([("/a", 1.0), ("/a", 1.0)], "uri string, timeout double"))
    assert ok.rows == 1


def test_mean_is_exact_in_double(spark):
    lines = [
        "x\tx\tx\tx\treqUri=/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\"}\tcost=16777216",
        "x\tx\tx\tx\treqUri=/a\tx\tparams={\"organization\":\"A\",\"os\":\"ios\"}\tcost=1",
    ]
    thresholds = stability.read_thresholds(spark.createDataFrame([], "uri string, timeout double"))
    flagged = stability.flag_overtime(stability.read_requests(_log(spark, lines)), thresholds)
    means = {r["organization"]: r["avg_time_consuming"] for r in stability.stability_report(flagged).collect()}
    assert means == {"A": 8388608.5, "all": 8388608.5}


def test_window_starts_are_not_worked_out_for_each_column(spark):
    rows = [("A", "smid", "d1", TODAY - back * DAY, "ios", 0, day) for back, day in ((0, D), (3, D + 1), (20, D + 2))]
    series = reports.activity_report_series(_state(spark, rows), [D, D + 1, D + 2])
    assert series._jdf.queryExecution().optimizedPlan().toString().count("make_timestamp_ltz") <= 6
    found = {r["date"]: r for r in series.where("organization = 'A'").collect()}
    counts = {day: _cells(found[day], reports.activity_column, ["ios"])["ios"] for day in found}
    assert counts == {D: (1, 1, 1, 1), D + 1: (0, 1, 1, 1), D + 2: (0, 0, 1, 1)}


def test_usual_times_are_reduced_as_whole_numbers_and_extreme_ones_exactly(spark):
    top, low = 2**63 - 1, -2**63
    seen = {"near": [(TODAY, 0), (TODAY - 1, 1)], "high": [(TODAY, 0), (top - 1, 1), (top, 0)],
            "low": [(low, 1)], "both": [(low, 1), (-5, 0)]}
    rows = [(D, "A", "tokenid", key, ts, None, flag) for key, events in seen.items() for ts, flag in events]
    obs = spark.createDataFrame(rows, "dt int, organization string, kind string, entity_id string, ts_ms long, "
                                      "os string, is_black int")
    delta = daily_delta(obs)
    assert {r["entity_id"]: (r["ts_ms"], r["is_black"]) for r in delta.collect()} == {
        "near": (TODAY, 0), "high": (top, 0), "low": (low, 1), "both": (-5, 0)}
    assert re.search(r"_p#\d+L", delta._jdf.queryExecution().optimizedPlan().toString())


def test_containers_in_place_as_text_and_of_other_types(spark):
    """Made-up lines: a container counts as an object or as its text, anything else only blanks its fields."""
    import json

    whole = {"profile.smid": "d", "profile.smid_os": "ios"}
    given = [whole, json.dumps(whole), 5, "x", [whole], None]
    lines = [json.dumps({"organization": "o", "features": f, "data": {"tokenId": str(n)}}) for n, f in enumerate(given)]
    rows = [("ae", 20261101, "ae-1", line) for line in lines]
    parsed = parse_feed_lines(spark.createDataFrame(rows, "source string, dt int, file_name string, line string"))
    found = sorted(map(tuple, parsed.select("tokenid", "reason", F.coalesce("smid", F.lit("-"))).collect()))
    assert found == [(str(n), "kept", "d") if n < 2 else (str(n), "bad_os", "-") for n in range(len(given))]
