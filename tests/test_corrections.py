"""Late files, stopped runs, unusual lines and keys. All lines and tenants here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from tests.helpers import feed_line, rows_of, write_tables

NOON = 1_793_534_400_000  # 2026-11-01 12:00 UTC
DAY_MS = 86_400_000
DAYS = [20261101, 20261102, 20261103]


def event(day: int, device: str, score="100", org="tenant-a", os="ios") -> dict:
    return {
        "organization": org, "timestamp": NOON + (day - 20261101) * DAY_MS,
        "data": {"tokenId": f"t-{device}", "ip": "10.0.0.1"},
        "features": {"profile.smid": device, "profile.smid_os": os, "profile.token_score_v1": score},
    }


def lines(day: int, *devices: str, **more) -> list[tuple]:
    return [feed_line(day, "ae", event(day, d, **more)) for d in devices]


STORED = {"device_state": [("tenant-a", "d0", "ios", str(NOON - 5 * DAY_MS), 20261031)]}


def tables(spark, folder, ae):
    return write_tables(spark, folder, STORED | {"ae_lines": ae})


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Tables before and after day 1 was delivered again with one device more, and a clean run over the latter."""
    old = [*lines(DAYS[0], "d1"), *lines(DAYS[1], "d2", os="android"), *lines(DAYS[2], "d1", "d3")]
    new = [*old, *lines(DAYS[0], "d2", score="900")]
    before = tables(spark, str(tmp_path_factory.mktemp("before")), old)
    after = tables(spark, str(tmp_path_factory.mktemp("after")), new)
    clean = jobs.daily_job(spark, after, str(tmp_path_factory.mktemp("clean")))
    clean.backfill(DAYS[0], DAYS[-1])
    return before, after, clean


@pytest.mark.parametrize("stop", [0, 1, 2, 3])
def test_stopped_correction_is_finished_by_resume(spark, corrected, scratch_dir, monkeypatch, stop):
    before, after, clean = corrected
    jobs.daily_job(spark, before, scratch_dir).backfill(DAYS[0], DAYS[-1])
    job = jobs.daily_job(spark, after, scratch_dir)
    write, left = job.store.write, [stop]

    def stopping(*args, **kwargs):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        return write(*args, **kwargs)

    monkeypatch.setattr(job.store, "write", stopping)
    monkeypatch.setattr(job, "write_reports", lambda days: stopping())
    with pytest.raises(KeyboardInterrupt):
        job.reprocess(DAYS[0], DAYS[-1])

    again = jobs.daily_job(spark, after, scratch_dir)
    assert rows_of(again.resume(DAYS[0], DAYS[-1])) == rows_of(clean.store.read_days(DAYS))
    for name in ("activity", "risk"):
        assert rows_of(again.report(name, DAYS)) == rows_of(clean.report(name, DAYS))


def test_rerun_of_a_day_drops_later_snapshots_and_old_rejects(spark, scratch_dir):
    bad = feed_line(DAYS[0], "ae", "{not json")
    first = tables(spark, f"{scratch_dir}/1", [bad, *lines(DAYS[0], "d1"), *lines(DAYS[1], "d2")])
    jobs.daily_job(spark, first, f"{scratch_dir}/out").backfill(DAYS[0], DAYS[1])
    assert spark.read.parquet(f"{scratch_dir}/out/rejects").count() == 1
    second = tables(spark, f"{scratch_dir}/2", [*lines(DAYS[0], "d1"), *lines(DAYS[1], "d2")])
    job = jobs.daily_job(spark, second, f"{scratch_dir}/out")
    job.run_day(DAYS[0])
    assert job.store.complete_days() == [DAYS[0]]
    assert spark.read.schema("rejects long, dt int").parquet(f"{scratch_dir}/out/rejects").count() == 0


def test_only_single_json_objects_and_whole_scores_count(spark, scratch_dir):
    import json

    good = json.dumps(event(DAYS[0], "good", score="699.9999999999"))
    bad = [good + " text", good + good, f"{good},{good}", "{'organization': 'tenant-a'}", "[" + good + "]", "null", "7"]
    folder = tables(spark, scratch_dir, [feed_line(DAYS[0], "ae", line) for line in [good, *bad, " "]])
    assert [(r.smid, r.score) for r in jobs.read_ae(spark, folder).collect()] == [("good", 699)]
    assert [r.rejects for r in jobs.reject_counts(spark, folder).collect()] == [len(bad)]
    assert {r.line for r in jobs.quarantine_bad_lines(spark, folder).collect()} == set(bad)


def test_reports_keep_unusual_tenant_keys(spark, scratch_dir):
    keys = ["two\nlines", 'quo"te', "back\\slash", "trailing ", "a,b", "x\ry"]
    folder = tables(spark, scratch_dir, [feed_line(DAYS[0], "ae", event(DAYS[0], "d", score="900", org=k)) for k in keys])
    job = jobs.daily_job(spark, folder, f"{scratch_dir}/out")
    job.run_day(DAYS[0])
    for name in ("activity", "risk"):
        found = {r.organization for r in job.report(name, [DAYS[0]]).collect()}
        assert set(keys) <= found


def test_text_round_trips(spark, scratch_dir):
    line = "a\tb\tc\td\treqUri=/x\te\tparams={\"organization\":\"o\",\"os\":\"ios\"}\r\tcost=3"
    folder = write_tables(spark, scratch_dir, STORED | {"access_log": [(DAYS[0], line)]})
    assert [r.line for r in jobs.extract_request_log(spark, folder).collect()] == [line]
    assert jobs.export_entity_jsonl(spark, folder, DAYS[0]).collect() == []


def test_stability_report_from_text_files(spark, scratch_dir):
    log = [f"a\tb\tc\td\treqUri=/x\te\tparams={{\"organization\":\"o\",\"os\":\"ios\"}}\tcost={c}" for c in (1, 5)]
    folder = write_tables(spark, scratch_dir, {"access_log": [(DAYS[0], x) for x in log], "uri_timeouts": [("/x", 2.5)]})
    spark.createDataFrame([(x,) for x in log], "value string").write.text(f"{scratch_dir}/log")
    for name, rows in (("good", ["/x\t2.5", "/x\t2.5"]), ("bad", ["/x"])):
        spark.createDataFrame([(x,) for x in rows], "value string").write.text(f"{scratch_dir}/{name}")
    report = jobs.stability_report_from_files(spark, f"{scratch_dir}/log", f"{scratch_dir}/good")
    assert rows_of(report) == rows_of(jobs.stability_report(spark, folder))
    with pytest.raises(Exception, match="no timeout"):
        jobs.stability_report_from_files(spark, f"{scratch_dir}/log", f"{scratch_dir}/bad")


def test_rebuild_reads_only_feed_days_up_to_its_day(spark, scratch_dir):
    folder = tables(spark, scratch_dir, [x for day in DAYS for x in lines(day, "d1")])
    plan = jobs.rebuild_state(spark, folder, DAYS[1])._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.splitlines() if "FileScan" in x and "line" in x]
    assert scans and all("In(dt" in x for x in scans)
