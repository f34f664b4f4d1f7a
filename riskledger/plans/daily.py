"""The daily job and the multi-day jobs built on it.

run_day: one arrival day of the three feeds plus the previous snapshot give
the new snapshot; the activity and risk report files and the reject counts of
the day are written next to it.

backfill: the same for a range of days, in date order. The feeds of the
whole range are parsed and reduced to daily deltas in one pass (one shuffle
keyed by day and entity, partially aggregated), written once, and then each
day's merge reads only its own small delta and the previous snapshot. The
previous snapshot is a bucketed table, so the merge join shuffles only the
delta. The reports of all days come out of one job over the written snapshots.

resume / reprocess: restart from the newest complete snapshot, or recompute a
corrected day and every later one, reusing backfill.

Every write replaces the day it writes, so running a day twice leaves the
same files and rows; snapshots are read back from storage before use, which
cuts lineage and keeps an executor loss from recomputing earlier days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import DEFAULT, Settings
from riskledger.operators.observations import entity_observations
from riskledger.operators.quality import REJECTS_SCHEMA, feed_rejects
from riskledger.operators.reports import (
    activity_columns,
    activity_report_rows,
    risk_columns,
    risk_report_rows,
)
from riskledger.operators.state import daily_delta, merge_day
from riskledger.plans.store import SnapshotStore
from riskledger.sinks.files import CSV_EXACT, CSV_READ
from riskledger.sources.feeds import all_feed_lines, kept_events, parse_feed_lines
from riskledger.sources.tables import day_range, shift_day


class SnapshotGapError(RuntimeError):
    """The snapshot of the day before a run is missing."""


_DELTA_SCHEMA = T.StructType([
    T.StructField("organization", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("os", T.StringType()),
    T.StructField("is_black", T.IntegerType()),
    T.StructField("dt", T.IntegerType()),
])

def _report_schema(columns: list[str]) -> T.StructType:
    fields = [T.StructField("organization", T.StringType())]
    fields += [T.StructField(c, T.LongType()) for c in columns[1:-1]]
    fields += [T.StructField("date", T.IntegerType())]
    return T.StructType(fields)


ACTIVITY_SCHEMA = _report_schema(activity_columns())
RISK_SCHEMA = _report_schema(risk_columns())


def write_report_files(states: DataFrame, days: Sequence[int], root: str, settings: Settings = DEFAULT) -> None:
    """Activity and risk report files of some days under root, one headerless CSV per report and day.

    states: the snapshots of exactly those days.
    """
    for name, rows in (
        ("activity", activity_report_rows(states, report_dates=days, settings=settings)),
        ("risk", risk_report_rows(states, report_dates=days, settings=settings)),
    ):
        out = rows.drop("_overall").withColumn("_day", F.col("date"))
        (out.repartition("_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("header", False)
         .options(**CSV_EXACT).partitionBy("_day").csv(f"{root}/reports/{name}"))


def days_without_reports(spark: SparkSession, root: str, days: Sequence[int]) -> list[int]:
    """Days that lack one of their report files under root."""
    found = []
    for name in ("activity", "risk"):
        try:
            rows = spark.read.csv(f"{root}/reports/{name}")
            found.append({int(r["_day"]) for r in rows.select("_day").distinct().collect()})
        except AnalysisException:
            return list(days)
    return [d for d in days if d not in found[0] & found[1]]


class DailyJob:
    """Daily state and report job over raw feed tables, writing under `root`.

    base_state: the stored snapshots the chain starts from (long state form,
    for example convert_state of the delivered snapshot tables); base_day
    finds its newest day on or before a given one, when there is a cheaper way
    than reading the days of base_state.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, base_state: DataFrame,
                 settings: Settings = DEFAULT, base_day: Callable[[int], int | None] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root.rstrip("/")
        self.base_state = base_state
        self.settings = settings
        self.store = SnapshotStore(spark, self.root)
        self.base_day = base_day or self._read_base_day
        self.previous_buckets: int | None = None

    # ------------------------------------------------------------------ inputs
    def _read_base_day(self, day: int) -> int | None:
        return self.base_state.where(F.col("dt") <= F.lit(day)).agg(F.max("dt")).first()[0]

    def previous_state(self, day: int, allow_gap: bool = False) -> DataFrame:
        """State the run of `day` starts from: the snapshot of the day before.

        Without allow_gap a missing previous day is an error; with it the
        newest complete snapshot before `day` is used.
        """
        self.previous_buckets = None
        prev = shift_day(day, -1)
        if self.store.is_complete(prev):
            return self._stored(prev)
        based = self.base_day(prev)
        if based == prev:
            return self.base_state.where(F.col("dt") == F.lit(prev))
        if not allow_gap:
            raise SnapshotGapError(f"no snapshot for {prev}, the day before {day}")
        stored = [d for d in self.store.complete_days() if d < day]
        if stored and (based is None or stored[-1] >= based):
            return self._stored(stored[-1])
        return self.base_state.where(F.col("dt") == F.lit(based)) if based else self.base_state.limit(0)

    def _stored(self, day: int) -> DataFrame:
        """A stored snapshot, remembering its bucket count for the next merge."""
        state = self.store.read(day)
        self.previous_buckets = self.store.bucket_count(day)
        return state

    def merge(self, previous: DataFrame, delta: DataFrame, day: int) -> DataFrame:
        """Merge a day into the previous state; a stored snapshot is never re-shuffled."""
        buckets = self.previous_buckets
        shuffle = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return merge_day(previous, delta, day, buckets if buckets and buckets != shuffle else None)

    def _observations(self, days: Sequence[int]) -> DataFrame:
        parsed = parse_feed_lines(all_feed_lines(self.spark, self.tables_dir, days), self.settings)
        return entity_observations(kept_events(parsed), self.settings)

    def count_rejects(self, days: Sequence[int]) -> DataFrame:
        """Reject counts of some days."""
        return feed_rejects(all_feed_lines(self.spark, self.tables_dir, days))

    # ----------------------------------------------------------------- outputs
    def write_rejects(self, days: Sequence[int]) -> None:
        """Replace the reject counts of some days, by a pass that reads no more than each line's validity.

        The counts are a few rows for each day, so days that no longer have
        any are found on the driver and emptied.
        """
        counts = self.count_rejects(days).select("source", "dt", "reason", "rejects").collect()
        path = f"{self.root}/rejects"
        if counts:
            (self.spark.createDataFrame(counts, REJECTS_SCHEMA).repartition(1).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path))
        none = self.spark.createDataFrame([], REJECTS_SCHEMA).drop("dt")
        for day in set(days) - {row["dt"] for row in counts}:
            none.write.mode("overwrite").parquet(f"{path}/dt={day}")

    def _invalidate(self, first: int) -> None:
        """Before a correction: no snapshot and no report from `first` on counts as present."""
        for day in self.store.mark_stale(first):
            for name, schema in (("activity", ACTIVITY_SCHEMA), ("risk", RISK_SCHEMA)):
                empty = self.spark.createDataFrame([], schema)
                empty.write.mode("overwrite").csv(f"{self.root}/reports/{name}/_day={day}")

    def write_reports(self, days: Sequence[int]) -> None:
        """Activity and risk report files, one headerless CSV per report and day."""
        write_report_files(self.store.read_days(list(days)), days, self.root, self.settings)

    def report(self, name: str, days: Sequence[int]) -> DataFrame:
        """Written report rows of some days, read back from their files."""
        schema = ACTIVITY_SCHEMA if name == "activity" else RISK_SCHEMA
        paths = [f"{self.root}/reports/{name}/_day={d}" for d in days]
        return self.spark.read.schema(schema).options(**CSV_READ).option("header", False).csv(paths)

    # -------------------------------------------------------------------- runs
    def run_day(self, day: int, allow_gap: bool = False) -> DataFrame:
        """Advance the state by one arrival day; write snapshot, rejects and reports.

        Snapshots of later days, if any, were built on the day's old state;
        they stop counting as complete, so resume() recomputes them.
        """
        previous = self.previous_state(day, allow_gap)
        self._invalidate(day)
        delta = daily_delta(self._observations([day]), self.settings, day)
        self.store.write(self.merge(previous, delta, day), day)
        self.write_rejects([day])
        self.write_reports([day])
        return self.store.read(day)

    def _write_deltas(self, days: Sequence[int]) -> DataFrame:
        """Daily deltas of all days in one pass, written once and read back."""
        path = f"{self.root}/_work/deltas"
        deltas = daily_delta(self._observations(days), self.settings)
        deltas.write.mode("overwrite").partitionBy("dt").parquet(path)
        self.write_rejects(days)
        return self.spark.read.schema(_DELTA_SCHEMA).parquet(path)

    def backfill(self, first: int, last: int, allow_gap: bool = False,
                 reports: bool = True) -> DataFrame:
        """Run every day first..last in date order; returns all their snapshots."""
        days = day_range(first, last)
        previous = self.previous_state(first, allow_gap)
        self._invalidate(first)
        deltas = self._write_deltas(days)
        marked = set(self.store.markers())
        for day in days:
            state = merge_day(previous, deltas.where(F.col("dt") == F.lit(day)), day)
            self.store.write(state, day, known_unmarked=day not in marked)
            previous = self.store.read(day)
        if reports:
            self.write_reports(days)
        return self.store.read_days(days)

    def resume(self, first: int, last: int) -> DataFrame:
        """Continue an interrupted backfill from the newest complete snapshot.

        Days first..k that are complete (in an unbroken chain) are kept as
        they are; the first incomplete day and everything after it are
        recomputed, replacing any partial write. Only reports that are missing
        or belong to recomputed days are written.
        """
        days = day_range(first, last)
        done = set(self.store.complete_days())
        todo = next((i for i, d in enumerate(days) if d not in done), None)
        if todo is not None:
            self.backfill(days[todo], last, reports=False)
        if missing := days_without_reports(self.spark, self.root, days):
            self.write_reports(missing)
        return self.store.read_days(days)

    def reprocess(self, first: int, last: int) -> DataFrame:
        """Recompute snapshots and reports first..last from the snapshot before first."""
        return self.backfill(first, last)
