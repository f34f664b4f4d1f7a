"""Scheduled intake: bring snapshots and reports up to date with whatever raw feed files have landed.

Feeds land as text files under landing/<feed>/dt=yyyyMMdd/. A ledger under the
output folder names the files of every finished run, so a file counts once
however often the job runs. Each run reduces only its new files to daily
deltas and keeps those; a late file therefore changes its day without the
day's other files being read again.

Order of a run: reduce the new files, take the completion mark from every
snapshot they change, enter the files in the ledger, then rebuild the days
without a mark. Wherever a run stops, the next one either repeats the
reduction (the files are not in the ledger yet) or finishes the days.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.operators.observations import entity_observations
from riskledger.operators.quality import REJECTS_SCHEMA, feed_rejects
from riskledger.operators.state import daily_delta, fold_days
from riskledger.plans.daily import _DELTA_SCHEMA, DailyJob
from riskledger.sources.feeds import FEEDS, kept_events, parse_feed_lines, scan_feed_files
from riskledger.sources.tables import day_range, shift_day

_LEDGER_SCHEMA = "path string, feed string, dt int, run int"


class FeedIntake(DailyJob):
    """Daily snapshots and reports under root, kept up to date with the files under landing."""

    def __init__(self, spark: SparkSession, landing: str, root: str, base_state: DataFrame, base_day: int,
                 settings: Settings = DEFAULT):
        """base_state: the snapshot of base_day, from which the chain of days starts."""
        super().__init__(spark, landing, root, base_state, settings, lambda day: base_day if base_day <= day else None)
        self.landing = landing.rstrip("/")
        self.first_day = shift_day(base_day, 1)

    # ------------------------------------------------------------------ files
    def ledger(self) -> DataFrame:
        """Files taken in so far, with the run that did."""
        try:
            return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.root}/ledger")
        except AnalysisException:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA)

    def landed_files(self) -> DataFrame:
        """(path, feed, dt) of every landed file; file contents are not read."""
        found = self.spark.createDataFrame([], "path string, feed string, dt int")
        for feed in FEEDS:
            try:
                files = self.spark.read.format("binaryFile").load(f"{self.landing}/{feed}")
            except AnalysisException:  # nothing of this feed has landed yet
                continue
            if "dt" in files.columns:
                found = found.union(files.select("path", F.lit(feed), F.col("dt").cast("int")))
        return found

    # ----------------------------------------------------------------- deltas
    def _reduce(self, files: list, run: int) -> None:
        """Daily deltas and reject counts of some files, replacing those of an unfinished run of that number."""
        lines = None
        for feed in FEEDS:
            paths = [f["path"] for f in files if f["feed"] == feed]
            if paths:
                some = scan_feed_files(self.spark, f"{self.landing}/{feed}", paths).withColumn("source", F.lit(feed))
                lines = lines.unionByName(some) if lines else some
        observed = entity_observations(kept_events(parse_feed_lines(lines, self.settings)), self.settings)
        daily_delta(observed, self.settings).write.mode("overwrite").parquet(f"{self.root}/taken/deltas/run={run}")
        feed_rejects(lines).write.mode("overwrite").parquet(f"{self.root}/taken/rejects/run={run}")

    def _taken(self, name: str, schema) -> DataFrame:
        """What finished runs kept, over all of them."""
        runs = [row["run"] for row in self.ledger().select("run").distinct().collect()]
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/taken/{name}/run={run}" for run in runs])

    def _write_deltas(self, days: Sequence[int]) -> DataFrame:
        """Deltas of some days over all runs; lines older than the chain count for its first day."""
        path = f"{self.root}/_work/deltas"
        wanted = F.col("dt").between(days[0], days[-1])
        if days[0] == self.first_day:
            wanted = F.col("dt") <= days[-1]
        deltas = daily_delta(self._taken("deltas", _DELTA_SCHEMA).where(wanted), self.settings)
        if days[0] == self.first_day:
            early = fold_days(deltas.where(F.col("dt") <= self.first_day), self.settings)
            early = early.withColumn("dt", F.lit(self.first_day))
            deltas = early.unionByName(deltas.where(F.col("dt") > self.first_day))
        deltas.write.mode("overwrite").partitionBy("dt").parquet(path)
        self.write_rejects(days)
        return self.spark.read.schema(_DELTA_SCHEMA).parquet(path)

    def count_rejects(self, days: Sequence[int]) -> DataFrame:
        counts = self._taken("rejects", REJECTS_SCHEMA).where(F.col("dt").isin(list(days)))
        return counts.groupBy("source", "dt", "reason").agg(F.sum("rejects").alias("rejects"))

    # -------------------------------------------------------------------- run
    def catch_up(self, before_commit: Callable[[], None] = lambda: None) -> int | None:
        """Take in all new files and rebuild the days they change; returns the newest day with a snapshot.

        Without new files and unfinished days nothing is written. Days run from
        the one after the base snapshot to the newest folder of any feed; a day
        without a folder has no lines. before_commit is called between reducing
        the new files and entering them in the ledger.
        """
        ledger = self.ledger()
        new = self.landed_files().join(ledger, "path", "left_anti").collect()
        if new:
            run = (ledger.agg(F.max("run")).first()[0] or 0) + 1
            self._reduce(new, run)
            before_commit()
            self._invalidate(max(min(f["dt"] for f in new), self.first_day))
            rows = [(f["path"], f["feed"], f["dt"], run) for f in new]
            entry = self.spark.createDataFrame(rows, _LEDGER_SCHEMA).coalesce(1)  # one file, so all or nothing
            entry.write.mode("append").parquet(f"{self.root}/ledger")
        last = self.ledger().agg(F.max("dt")).first()[0]
        if last is None or last < self.first_day:
            return None
        self.resume(self.first_day, last)
        return last
