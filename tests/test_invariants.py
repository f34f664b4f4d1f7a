"""Laws every result keeps, round trips of the exports, and the shape of the plans."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.operators import reports
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_reports_keep_their_laws(spark, small):
    assert jobs.report_law_check(spark, small).count() == 0


def test_day_by_day_chain_equals_one_pass_rebuild(spark, small):
    days = jobs.feed_days(spark, small)
    chain = jobs.backfill_days(spark, small).where(F.col("dt") == days[-1])
    assert rows_of(chain) == rows_of(jobs.rebuild_state(spark, small, days[-1]))


def test_partitioning_does_not_change_reports(spark, small):
    state = jobs.state_as_of(spark, small)
    day = jobs.newest_snapshot_day(spark, small)
    a = rows_of(reports.activity_report(state.repartition(3), day))
    b = rows_of(reports.activity_report(state.repartition(17, "entity_id"), day))
    assert a == b


@pytest.mark.parametrize("exact_job,approx_job", [
    (jobs.activity_report, jobs.approx_activity_report),
    (jobs.risk_report, jobs.approx_risk_report),
])
def test_approximate_reports_stay_within_bounds(spark, data_root, exact_job, approx_job):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["organization"] + str(i): r.asDict() for i, r in enumerate(exact_job(spark, folder).orderBy("organization").collect())}
    approx = {r["organization"] + str(i): r.asDict() for i, r in enumerate(approx_job(spark, folder).orderBy("organization").collect())}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        for col, c in row.items():
            if col in ("organization", "date"):
                continue
            got = approx[key][col]
            assert got >= 0 and abs(got - c) <= 0.15 * c + 2, (key, col, c, got)
            if c == 0:
                assert got == 0


def test_entity_export_round_trips(spark, small):
    exported = jobs.export_entity_jsonl(spark, small).collect()
    reduced = jobs.daily_any_risk(spark, small).collect()
    want = set()
    for r in reduced:
        name, flag = ("ip", "isblack") if r["kind"] == "ip" else ("phone", "phoneblack")
        rec = {"org": r["organization"], name: r["entity_id"], flag: str(r["is_black"])}
        if r["ts_ms"] is not None:
            rec["time"] = str(r["ts_ms"])
        want.add((r["kind"], json.dumps(rec, sort_keys=True)))
    got = {(r["kind"], json.dumps(json.loads(r["line"]), sort_keys=True)) for r in exported}
    assert got == want and len(exported) == len(reduced)


def test_endpoint_export_round_trips(spark, small):
    exported = jobs.export_endpoint_jsonl(spark, small).collect()
    assert exported
    for r in exported:
        back = json.loads(r["line"])
        assert (back["uri"], back["org"], back["uricnt"], back["timeoutcnt"]) == (
            r["uri"], r["org"], r["uricnt"], r["timeoutcnt"])
        assert abs(back["cost"] - r["cost"]) <= 1e-9 * max(1.0, abs(r["cost"]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_prune_snapshots(spark, small):
    for job in (jobs.rebuild_state, jobs.reject_counts, jobs.flag_overtime, jobs.risk_report_any_flag):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in _plan(jobs.flag_overtime(spark, small))
    day = jobs.newest_snapshot_day(spark, small)
    assert f"EqualTo(dt,{day})" in _plan(jobs.state_as_of(spark, small))


def test_a_report_shuffles_the_stored_state_once(spark, small):
    state = jobs.state_as_of(spark, small)
    day = jobs.newest_snapshot_day(spark, small)
    report = reports.activity_report(state, day)
    report.collect()
    final = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The identifier-keyed exchange of the stored state runs once; the other
    # report branch reuses it instead of scanning and shuffling again.
    lines = final.splitlines()
    assert sum(1 for x in lines if "REPARTITION_BY_COL" in x and "ReusedExchange" not in x) == 1
    assert any("ReusedExchange" in x for x in lines)
