"""Rapid device changes: a plain search, a stream with a restart, and late events."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from riskledger.operators.device_changes import WINDOW_MS, WINDOWS_A_SPAN, _spans, rapid_device_changes
from riskledger.streaming.devices import DeviceChangeStream
from tests.helpers import rows_of

COLUMNS = ["organization", "tokenid", "ts_ms", "devices"]
START = 1_793_491_200_000  # 2026-11-01, UTC
DAY = 86_400_000


def _events() -> list[tuple]:
    """Made-up events of a busy account and some quiet ones, with late, repeated and far-off times."""
    draw = random.Random(4)
    events = []
    for day in range(4):
        for _ in range(250):
            account = draw.choice(["busy"] * 5 + ["a", "A", "a "])
            late = draw.choice([0, 0, 0, 1, 6, 12])
            time = START + (day - late) * DAY + draw.randrange(40) * 60_000 + draw.choice([0, 0, 1])
            events.append((20261101 + day, draw.choice(["x", "y"]), account, f"device {draw.randrange(6)}", time))
    return events + events[::7]


def _searched(events: list[tuple], window: int, least: int) -> list[tuple]:
    seen = {e[1:] for e in events if -7 <= (e[4] - START) // DAY - (e[0] - 20261101) <= 2}
    found = set()
    for org, account, _, time in seen:
        devices = {d for o, a, d, t in seen if (o, a) == (org, account) and time - window <= t <= time}
        if len(devices) >= least:
            found.add((org, account, time, len(devices)))
    return sorted(found)


def test_batch_equals_plain_search(spark):
    events = _events()
    odd = [(20261101, "x", None, "d", START), (20261101, "x", "busy", None, START), (20261101, "x", "busy", "d", None)]
    frame = spark.createDataFrame(events + odd, "dt int, organization string, tokenid string, smid string, ts_ms long")
    for window, least in ((600_000, 2), (60_000, 3)):
        found = rapid_device_changes(frame, window, least)
        assert sorted(map(tuple, found.select(*COLUMNS).collect())) == _searched(events, window, least)
    assert rapid_device_changes(frame.limit(0)).count() == 0


def _line(event: tuple, feed: str) -> str:
    _, org, account, device, time = event
    if feed == "ae":
        return json.dumps({"organization": org, "timestamp": time, "data": {"tokenId": account},
                           "features": {"profile.smid": device, "profile.smid_os": "android"}})
    return json.dumps({"organization": org, "timestamp": time, "step": "sverify", "feature": {
        "data.tokenId": account, "profile.smid": device, "captcha.os": "ios"}})


def test_stream_with_restart_equals_plain_search(spark, scratch_dir):
    events = _events()
    folders = {feed: f"{scratch_dir}/landing/{feed}" for feed in ("ae", "captcha")}

    def land(day: int) -> None:
        for k, feed in enumerate(folders):
            rows = [(day, feed, _line(e, feed)) for n, e in enumerate(events) if e[0] == day and n % 2 == k]
            frame = spark.createDataFrame(rows, "dt int, file_name string, line string")
            frame.coalesce(1).write.mode("append").parquet(folders[feed])

    for days in ((20261101, 20261102), (20261103, 20261104)):
        for day in days:
            land(day)
        job = DeviceChangeStream(spark, folders, f"{scratch_dir}/job")
        job.run(max_files_per_trigger=1)
    found = sorted(map(tuple, job.alerts().select(*COLUMNS).collect()))
    assert found == _searched(events, 600_000, 2)
    job.run()
    assert rows_of(job.alerts()) == rows_of(spark.createDataFrame(found, job.alerts().schema))


def test_most_sightings_belong_to_one_span(spark):
    times = spark.range(START, START + 2 * WINDOWS_A_SPAN * WINDOW_MS, 60_000).withColumnRenamed("id", "ts_ms")
    spans = times.select(F.size(_spans(F.col("ts_ms"), WINDOW_MS)).alias("n")).groupBy("n").count()
    assert dict(map(tuple, spans.collect())) == {1: 2 * (WINDOWS_A_SPAN - 1) * 10, 2: 2 * 10}
