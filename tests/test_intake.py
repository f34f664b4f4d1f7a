"""Raw feed files landing in any order give the state of one pass over all their lines."""

from __future__ import annotations

import json
import os
import random

import pytest

from riskledger import jobs
from riskledger.plans.intake import FeedIntake
from tests.helpers import feed_line, rows_of, write_tables


def event(day: int, k: int, score: int = 0) -> dict:
    """A made-up ae event; its account and phone recur over the days."""
    return {
        "organization": f"t{k % 2}", "timestamp": 1793491200000 + (day - 20261101) * 86_400_000 + k * 1000,
        "data": {"tokenId": f"a{k % 5}", "ip": f"10.0.0.{k % 7}"},
        "features": {"profile.smid": f"d{k % 6}", "profile.smid_os": "ios" if k % 3 else "android",
                     "profile.token_score_v1": score, "profile.phone": f"p{k % 4}"},
    }


@pytest.fixture
def lines():
    draw = random.Random(3)
    days = [20261101, 20261102, 20261104]
    rows = [(day, json.dumps(event(day, draw.randrange(40), draw.choice([0, 900])))) for day in days for _ in range(25)]
    return rows + [(20261102, "{broken"), (20261102, "{broken"), (20261104, ""), (20261104, "[1]")]


def land(folder, feed, day, name, lines):
    os.makedirs(f"{folder}/{feed}/dt={day}", exist_ok=True)
    with open(f"{folder}/{feed}/dt={day}/{name}", "w", newline="") as file:
        file.write("\r\n".join(lines))


def tables_of(spark, folder, lines):
    old = [("t0", "a1", "1700000000000", 1, 20261031), ("t9", "a1", "#", 0, 20261031)]
    feed = [feed_line(day, "ae", line) for day, line in lines]
    return write_tables(spark, folder, {"ae_lines": feed, "token_state": old})


def test_late_files_stops_and_runs_without_new_files(spark, scratch_dir, lines):
    tables = tables_of(spark, f"{scratch_dir}/tables", lines)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    late = [line for day, line in lines if day == 20261101][:10]
    land(landing, "ae", 20261101, "one", [line for day, line in lines if day == 20261101][10:])
    land(landing, "ae", 20261102, "one", [line for day, line in lines if day == 20261102])
    first = jobs.catch_up_from_files(spark, tables, landing, out)
    assert {row.dt for row in first.collect()} == {20261102}

    land(landing, "ae", 20261101, "late", late)
    land(landing, "ae", 20261104, "one", [line for day, line in lines if day == 20261104])
    base = jobs.stored_state(spark, tables, day=20261031)
    job = FeedIntake(spark, landing, out, base, 20261031)

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):  # stopped after reading, before the files count as taken in
        job.catch_up(before_commit=stop)
    assert job.ledger().count() == 2

    job.resume = lambda *_: stop()
    with pytest.raises(KeyboardInterrupt):  # stopped before the changed days are rebuilt
        job.catch_up()
    assert job.ledger().count() == 4 and job.store.complete_days() == []

    state = jobs.catch_up_from_files(spark, tables, landing, out)
    assert rows_of(state) == rows_of(jobs.rebuild_state(spark, tables, 20261104))
    job = FeedIntake(spark, landing, out, base, 20261031)
    days = [20261101, 20261102, 20261103, 20261104]
    assert job.store.complete_days() == days
    for day in days:
        assert rows_of(job.store.read(day)) == rows_of(jobs.rebuild_state(spark, tables, day))
    rejects = spark.read.parquet(f"{out}/rejects").select("source", "dt", "reason", "rejects")
    assert rows_of(rejects) == rows_of(jobs.reject_counts(spark, tables))
    assert {row.date for row in job.report("activity", days).collect()} == set(days)

    before = {os.path.join(at, name) for at, _, names in os.walk(out) for name in names}
    jobs.catch_up_from_files(spark, tables, landing, out)
    assert {os.path.join(at, name) for at, _, names in os.walk(out) for name in names} == before


def test_files_older_than_the_stored_snapshot(spark, scratch_dir):
    old = [(20261030, json.dumps(event(20261030, k, 900))) for k in range(8)]
    tables = tables_of(spark, f"{scratch_dir}/tables", old + [(20261101, json.dumps(event(20261101, 3)))])
    for day, line in old:
        land(f"{scratch_dir}/landing", "ae", day, str(hash(line)), [line])
    empty = jobs.catch_up_from_files(spark, tables, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    assert {row.dt for row in empty.collect()} == {20261031}
    land(f"{scratch_dir}/landing", "ae", 20261101, "new", [json.dumps(event(20261101, 3))])
    state = jobs.catch_up_from_files(spark, tables, f"{scratch_dir}/landing", f"{scratch_dir}/out")
    assert rows_of(state) == rows_of(jobs.rebuild_state(spark, tables, 20261101))
