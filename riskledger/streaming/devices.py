"""Alerts for accounts that change devices within minutes, from streaming feeds.

Spark keeps the sightings of each account in overlapping spans of time, and
forgets a span once no line can arrive for it any more. Every micro-batch
looks again only at spans with new sightings, so an alert is out with the
batch that completes it, and a late event can add or raise later ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.operators.device_changes import (
    DAYS_AHEAD,
    DAYS_BACK,
    WINDOW_MS,
    WINDOWS_A_SPAN,
    rapid_changes_in_spans,
    timely_sightings,
)
from riskledger.sources.feeds import kept_events, parse_feed_lines
from riskledger.streaming.state import line_stream

ALERT_SCHEMA = "organization string, tokenid string, ts_ms long, devices long"


class DeviceChangeStream:
    """feed_folders: a landing folder for each feed with accounts ("ae", "captcha"), filled in order of dt.

    Every batch writes its alerts under its own id, replacing what a stopped
    attempt left, and Spark's checkpoint under root remembers lines and spans.
    """

    def __init__(self, spark: SparkSession, feed_folders: Mapping[str, str], root: str,
                 window_ms: int = WINDOW_MS, min_devices: int = 2, settings: Settings = DEFAULT):
        self.spark = spark
        self.feed_folders = dict(feed_folders)
        self.root = root.rstrip("/")
        self.window_ms = window_ms
        self.min_devices = min_devices
        self.settings = settings

    def _sightings(self, feed: str, folder: str, max_files_per_trigger: int | None) -> DataFrame:
        lines = line_stream(self.spark, {feed: folder}, max_files_per_trigger)
        seen = timely_sightings(kept_events(parse_feed_lines(lines, self.settings)))
        # The newest event may be DAYS_AHEAD of its arrival, and the next line DAYS_BACK behind it. Each feed has
        # its own mark, and Spark goes by the slower one.
        kept_days = DAYS_BACK + DAYS_AHEAD + 1
        return seen.withColumn("time", F.timestamp_millis("ts_ms")).withWatermark("time", f"{kept_days} days")

    def _write_alerts(self, spans: DataFrame, batch_id: int) -> None:
        # Most spans hold too few devices for any alert, and go no further.
        several = spans.where(F.size(F.array_distinct("seen.smid")) >= self.min_devices)
        sightings = several.select(
            "organization", "tokenid", F.unix_millis("span.start").alias("span_ms"), F.inline("seen"))
        alerts = rapid_changes_in_spans(sightings, self.window_ms, self.min_devices)
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")

    def run(self, max_files_per_trigger: int | None = 1) -> None:
        """Consume every line available now, then stop; run again to go on from there."""
        feeds = [self._sightings(*feed, max_files_per_trigger) for feed in self.feed_folders.items()]
        seen = feeds[0]
        for feed in feeds[1:]:
            seen = seen.unionByName(feed)
        step = WINDOWS_A_SPAN * self.window_ms
        span = F.window("time", f"{step + self.window_ms} milliseconds", f"{step} milliseconds")
        spans = seen.groupBy("organization", "tokenid", span.alias("span")).agg(
            F.collect_set(F.struct("smid", "ts_ms")).alias("seen"))
        query = (
            spans.writeStream.outputMode("update").foreachBatch(self._write_alerts)
            .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def alerts(self) -> DataFrame:
        """All alerts so far: organization, tokenid, ts_ms, devices. Late events only ever raise a count."""
        try:
            found = self.spark.read.schema(ALERT_SCHEMA).parquet(f"{self.root}/alerts")
        except AnalysisException:
            return self.spark.createDataFrame([], ALERT_SCHEMA)
        return found.groupBy("organization", "tokenid", "ts_ms").agg(F.max("devices").alias("devices"))
