"""Accounts seen on several devices within minutes, a sign of a takeover.

Time is dealt into spans of a few search windows, and each span begins with
the last window of the one before. Most sightings so belong to one span only,
and all of a span but its first window has what it needs within it. So an
account's history is never gathered as a whole, neither in one task nor in a
stream's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.columns import yyyymmdd_to_date

WINDOW_MS = 600_000
# A span starts so many windows after the one before it, and is one window longer than that.
WINDOWS_A_SPAN = 6
DAY_MS = 86_400_000
# Events older than this many days at their arrival, or further ahead, do not count.
DAYS_BACK, DAYS_AHEAD = 7, 2

_SPAN = ["organization", "tokenid", "span_ms"]


def timely_sightings(events: DataFrame) -> DataFrame:
    """Events (dt, organization, tokenid, smid, ts_ms) with account, device and a time near their arrival day."""
    day = F.unix_date(yyyymmdd_to_date(F.col("dt"))).cast("long")
    near = (F.col("ts_ms") >= (day - DAYS_BACK) * DAY_MS) & (F.col("ts_ms") < (day + DAYS_AHEAD + 1) * DAY_MS)
    named = F.col("organization").isNotNull() & F.col("tokenid").isNotNull() & F.col("smid").isNotNull()
    return events.where(named & near).select("organization", "tokenid", "smid", "ts_ms")


def _spans(ts_ms: Column, window_ms: int) -> Column:
    step = WINDOWS_A_SPAN * window_ms
    into = F.pmod(ts_ms, F.lit(step))
    own = ts_ms - into
    return F.when(into < window_ms, F.array(own - step, own)).otherwise(F.array(own))


def rapid_changes_in_spans(sightings: DataFrame, window_ms: int, min_devices: int) -> DataFrame:
    """Rows after the first window of each span with at least min_devices devices in the window_ms before them.

    sightings holds organization, tokenid, span_ms (the span's start), smid and
    ts_ms, each once. A device counts from a sighting until the window has
    passed or the next sighting takes over, so a running sum of starts and
    ends gives the devices at any time without comparing sightings in pairs.
    """
    following = F.lead("ts_ms").over(Window.partitionBy(*_SPAN, "smid").orderBy("ts_ms"))
    until = F.least(F.col("ts_ms") + window_ms + 1, following)
    turns = sightings.withColumn("until", until).select(*_SPAN, F.inline(F.array(
        F.struct(F.col("ts_ms").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
    )))
    moments = turns.groupBy(*_SPAN, "at").agg(F.sum("change").alias("change"), F.max("change").alias("seen"))
    so_far = Window.partitionBy(*_SPAN).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("devices", F.sum("change").over(so_far))
        .where((F.col("seen") == 1) & (F.col("devices") >= min_devices))
        .where(F.col("at").between(
            F.col("span_ms") + window_ms, F.col("span_ms") + (WINDOWS_A_SPAN + 1) * window_ms - 1))
        .select("organization", "tokenid", F.col("at").alias("ts_ms"), "devices")
    )


def rapid_device_changes(events: DataFrame, window_ms: int = WINDOW_MS, min_devices: int = 2) -> DataFrame:
    """Times at which an account had been seen on min_devices or more devices within window_ms.

    One row per organization, tokenid and ts_ms of an event, with the number
    of different devices from ts_ms - window_ms to ts_ms, both included.
    """
    dealt = timely_sightings(events).withColumn("span_ms", F.explode(_spans(F.col("ts_ms"), window_ms)))
    return rapid_changes_in_spans(dealt.distinct(), window_ms, min_devices)
