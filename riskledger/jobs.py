"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the delivered
tables (ae_lines, captcha_lines, fp_lines, access_log, uri_timeouts and the
four *_state snapshots, one Parquet dataset each) and returns a DataFrame.
Optional parameters default to what the data implies: report dates default
to the newest stored snapshot, feed days to the days present in the feeds.
Jobs that write (snapshots, report files, exports) write under a fresh folder
inside the session's shared checkpoint folder unless given an output folder,
and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskledger.config import DEFAULT, LEGACY, LEGACY_PROXY_TTL_MS, Settings
from riskledger.functions.columns import is_placeholder
from riskledger.operators import (
    activity_periods,
    device_changes,
    feed_schema,
    flag_history,
    latency_shifts as shifts,
    linked_accounts,
    migration,
    networks,
    quality,
    reports,
    retention,
    signals,
    stability,
)
from riskledger.operators.observations import entity_observations as _observations_of
from riskledger.operators.state import (
    convert_state as _convert_state,
)
from riskledger.operators.state import (
    daily_any_risk as _daily_any_risk,
)
from riskledger.operators.state import (
    daily_delta as _daily_delta,
)
from riskledger.operators.state import (
    flagged_entities,
    state_changes,
)
from riskledger.operators.state import (
    rebuild_state as _rebuild_state,
)
from riskledger.plans.daily import ACTIVITY_SCHEMA, RISK_SCHEMA, DailyJob
from riskledger.plans.erasure import erase
from riskledger.plans.intake import FeedIntake
from riskledger.session import saved, workspace
from riskledger.sinks.files import (
    json_line,
    read_day_lines,
    read_lines,
    read_partitioned_lines,
    read_report_csv,
    write_lines,
    write_report_csv,
)
from riskledger.sources import feeds
from riskledger.sources.tables import STATE_TABLES, day_range, kind_column, read_table, select_days

# ----------------------------------------------------------------------------- inputs


def stored_state(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT,
                 day: int | None = None) -> DataFrame:
    """The delivered snapshot tables as one clean long state table.

    With `day`, only that snapshot is read: the dt predicate reaches the
    Parquet scans (and prunes dt partitions in a partitioned store) before
    any shuffle.
    """
    t = {}
    for kind, name in STATE_TABLES.items():
        df = read_table(spark, tables_dir, name)
        t[kind] = df.where(F.col("dt") == F.lit(day)) if day is not None else df
    return _convert_state(t["smid"], t["tokenid"], t["ip"], t["phone"], settings)


def _stored_days(spark: SparkSession, tables_dir: str) -> list[int]:
    """Every dt present in the snapshot tables (a one-column scan; one value per day)."""
    days = None
    for name in STATE_TABLES.values():
        d = read_table(spark, tables_dir, name).select("dt")
        days = d if days is None else days.unionByName(d)
    return sorted(int(r["dt"]) for r in days.distinct().collect() if r["dt"] is not None)


def _has_state_rows(spark: SparkSession, tables_dir: str, day: int, settings: Settings) -> bool:
    """Whether any stored row of `day` survives conversion; reads that day only, stops at one."""
    for kind, name in STATE_TABLES.items():
        df = read_table(spark, tables_dir, name).where(F.col("dt") == F.lit(day))
        ok = F.col("organization").isNotNull() & ~is_placeholder(F.col(kind_column(kind)), settings.placeholders)
        if df.where(ok).limit(1).count() > 0:
            return True
    return False


def snapshot_day_on_or_before(spark: SparkSession, tables_dir: str, day: int,
                              settings: Settings = DEFAULT, stored: list[int] | None = None) -> int | None:
    """Newest stored snapshot day not after `day`, or None.

    Candidate days come from a scan of the dt column alone; each candidate,
    newest first, is then probed with a read pruned to that day.
    """
    stored = stored if stored is not None else _stored_days(spark, tables_dir)
    for d in sorted((d for d in stored if d <= day), reverse=True):
        if _has_state_rows(spark, tables_dir, d, settings):
            return d
    return None


def newest_snapshot_day(spark: SparkSession, tables_dir: str) -> int:
    """Newest dt among the delivered snapshot tables."""
    days = _stored_days(spark, tables_dir)
    if not days:
        raise ValueError("the snapshot tables hold no rows")
    return days[-1]


def feed_days(spark: SparkSession, tables_dir: str) -> list[int]:
    """Arrival days present in the three feeds (one value per day)."""
    days = None
    for feed in feeds.FEEDS:
        d = feeds.feed_lines(spark, tables_dir, feed).select("dt")
        days = d if days is None else days.unionByName(d)
    return sorted(int(r["dt"]) for r in days.distinct().collect())


def _first_feed_day(spark, tables_dir) -> int:
    return feed_days(spark, tables_dir)[0]


def _last_feed_day(spark, tables_dir) -> int:
    return feed_days(spark, tables_dir)[-1]


def parsed_feeds(spark: SparkSession, tables_dir: str, days=None,
                 settings: Settings = DEFAULT) -> DataFrame:
    return feeds.parse_feed_lines(feeds.all_feed_lines(spark, tables_dir, days), settings)


def observations(spark: SparkSession, tables_dir: str, days=None,
                 settings: Settings = DEFAULT) -> DataFrame:
    events = feeds.kept_events(parsed_feeds(spark, tables_dir, days, settings))
    return _observations_of(events, settings)


def _state_at(spark, tables_dir, report_date, settings=DEFAULT) -> tuple[DataFrame, int]:
    """Stored state as of report_date (default: the newest snapshot), reading one snapshot."""
    stored = _stored_days(spark, tables_dir)
    if report_date is not None:
        day = report_date
    elif stored:
        day = stored[-1]
    else:
        raise ValueError("the snapshot tables hold no rows")
    found = snapshot_day_on_or_before(spark, tables_dir, day, settings, stored)
    if found is None:
        return stored_state(spark, tables_dir, settings).where(F.lit(False)), day
    return stored_state(spark, tables_dir, settings, found), day


def _rebuilt(spark, tables_dir, day, settings) -> tuple[DataFrame, int]:
    """State at `day`, reading only feed days that exist up to it."""
    days = feed_days(spark, tables_dir)
    day = day if day is not None else days[-1]
    snapshot, _ = _state_at(spark, tables_dir, day, settings)
    obs = observations(spark, tables_dir, [d for d in days if d <= day], settings)
    return _rebuild_state(snapshot, obs, day, settings), day


# ----------------------------------------------------------------------------- readers


def scan_feed_day(spark: SparkSession, tables_dir: str, feed: str = "ae",
                  day: int | None = None) -> DataFrame:
    """Every raw line of one feed for one arrival day, untouched."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    return feeds.feed_lines(spark, tables_dir, feed, day).select("dt", "file_name", "line")


def read_ae(spark: SparkSession, tables_dir: str, days=None, settings: Settings = DEFAULT) -> DataFrame:
    """Typed scored business events of the ae feed that pass the input rules."""
    return feeds.read_feed(spark, tables_dir, "ae", days, settings)


def read_captcha(spark: SparkSession, tables_dir: str, days=None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Typed verified captcha events."""
    return feeds.read_feed(spark, tables_dir, "captcha", days, settings)


def read_fp(spark: SparkSession, tables_dir: str, days=None, settings: Settings = DEFAULT) -> DataFrame:
    """Typed device-fingerprint events with times in milliseconds."""
    return feeds.read_feed(spark, tables_dir, "fp", days, settings)


def read_mixed_feeds(spark: SparkSession, tables_dir: str, days=None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """All feed lines as one input, each parsed by the schema its file name selects."""
    return feeds.read_mixed_feeds(feeds.all_feed_lines(spark, tables_dir, days), settings)


def entity_observations(spark: SparkSession, tables_dir: str, days=None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """(dt, source, organization, kind, entity_id, ts_ms, os, is_black) of every kept event."""
    return observations(spark, tables_dir, days, settings)


def filter_funnel(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Lines per feed and day, split by the first input rule that removes them."""
    return quality.filter_funnel(parsed_feeds(spark, tables_dir, None, settings))


def late_event_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Kept events per feed and day timed before, after or without a day."""
    events = feeds.kept_events(parsed_feeds(spark, tables_dir, None, settings))
    return quality.late_event_counts(events)


def reject_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unparseable lines per source, arrival day and reason (blank lines ignored)."""
    feed_bad = quality.feed_rejects(feeds.all_feed_lines(spark, tables_dir))
    log_bad = stability.request_rejects(read_table(spark, tables_dir, "access_log"))
    return feed_bad.unionByName(log_bad)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Set aside feed lines that are not JSON objects; pass the rest on unchanged.

    Writes quarantine/ (bad lines) and passed/ (good lines) as Parquet tables
    partitioned by source, returns the quarantined lines read back.
    """
    out = out_dir or workspace(spark, "quarantine")
    parsed = feeds.parse_feed_lines(feeds.all_feed_lines(spark, tables_dir), settings)
    quality.quarantined_lines(parsed).write.mode("overwrite").partitionBy("source").parquet(
        f"{out}/quarantine"
    )
    quality.passed_lines(parsed).write.mode("overwrite").partitionBy("source").parquet(f"{out}/passed")
    schema = "dt int, file_name string, line string, source string"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").select("source", "dt", "file_name", "line")


def erase_entities(spark: SparkSession, tables_dir: str, requests: DataFrame,
                   out_dir: str | None = None) -> DataFrame:
    """Write all tables without the requested accounts and phones (kind, entity_id); returns the removals per day."""
    return erase(spark, tables_dir, requests, out_dir or workspace(spark, "erased"))


# ----------------------------------------------------------------------------- state


def convert_state(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The four delivered snapshot tables as one clean long state table."""
    return stored_state(spark, tables_dir, settings)


def state_as_of(spark: SparkSession, tables_dir: str, day: int | None = None,
                settings: Settings = DEFAULT) -> DataFrame:
    """The stored state that holds on `day`: the newest snapshot on or before it."""
    state, _ = _state_at(spark, tables_dir, day, settings)
    return state


def daily_delta(spark: SparkSession, tables_dir: str, day: int | None = None,
                settings: Settings = DEFAULT) -> DataFrame:
    """One arrival day reduced to one row per key: latest time with its OS or flag."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    return _daily_delta(observations(spark, tables_dir, day, settings), settings)


def daily_any_risk(spark: SparkSession, tables_dir: str, day: int | None = None,
                   settings: Settings = DEFAULT) -> DataFrame:
    """IPs and phones of one day: latest time, flagged if any event was."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    return _daily_any_risk(observations(spark, tables_dir, day, settings))


def rebuild_state(spark: SparkSession, tables_dir: str, day: int | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """State at `day` in one pass over the stored snapshot and all feed days up to it."""
    state, _ = _rebuilt(spark, tables_dir, day, settings)
    return state


def rebuild_state_compat(spark: SparkSession, tables_dir: str, day: int | None = None) -> DataFrame:
    """rebuild_state under the legacy proxy age limit and captcha account rules."""
    legacy = DEFAULT.with_(proxy_ttl_ms=LEGACY_PROXY_TTL_MS, keep_captcha_placeholders=True)
    return rebuild_state(spark, tables_dir, day, legacy)


def state_change_log(spark: SparkSession, tables_dir: str, day: int | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Keys the update of `day` inserted or changed, with their old values."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    previous, _ = _state_at(spark, tables_dir, _day_before(day), settings)
    return state_changes(previous, observations(spark, tables_dir, day, settings), day, settings)


def _day_before(day: int) -> int:
    from riskledger.sources.tables import shift_day

    return shift_day(day, -1)


def snapshot_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing days, or days missing a kind, in the delivered snapshot chain."""
    present = None
    for kind, name in STATE_TABLES.items():
        d = read_table(spark, tables_dir, name).select("dt", F.lit(kind).alias("kind")).distinct()
        present = d if present is None else present.unionByName(d)
    return quality.snapshot_gaps(present)


def flagged_entity_list(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                        window: str = "30d", settings: Settings = DEFAULT) -> DataFrame:
    """Flagged accounts, IPs and phones behind the risk counts of one window."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return flagged_entities(state, reports.window_start_ms(day, window, settings))


def shared_identifiers(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                       window: str = "30d", min_tenants: int = 2,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Devices, IPs and phones active under at least min_tenants tenants in a window."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return signals.shared_identifiers(state, day, window, min_tenants, settings=settings)


def rapid_device_changes(spark: SparkSession, tables_dir: str, days=None,
                         window_ms: int = device_changes.WINDOW_MS, min_devices: int = 2,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Accounts seen on several devices within minutes in delivered feeds; DeviceChangeStream does it as they land."""
    columns = ["dt", "organization", "tokenid", "smid", "ts_ms"]
    ae, captcha = (feeds.read_feed(spark, tables_dir, f, days, settings).select(*columns) for f in ("ae", "captcha"))
    return device_changes.rapid_device_changes(ae.unionByName(captcha), window_ms, min_devices)


def retention_report(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """New devices and accounts of each feed day, and how many are active again on each later day."""
    return retention.retention_report(
        observations(spark, tables_dir, None, settings), stored_state(spark, tables_dir, settings),
        _last_feed_day(spark, tables_dir), settings,
    )


# ----------------------------------------------------------------------------- reports


def _written_report(spark, report: DataFrame, schema: T.StructType, name: str,
                    out_dir: str | None) -> DataFrame:
    path = f"{out_dir or workspace(spark, name)}/{name}"
    write_report_csv(report, path, header=False)
    return read_report_csv(spark, path, schema)


def activity_report(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                    out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The 26-column activity report of the stored state, written as one headerless CSV."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    report = reports.activity_report(state, day, settings)
    return _written_report(spark, report, ACTIVITY_SCHEMA, "activity_report", out_dir)


def risk_report(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The 14-column risk report of the stored state, written as one headerless CSV."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    report = reports.risk_report(state, day, settings)
    return _written_report(spark, report, RISK_SCHEMA, "risk_report", out_dir)


def activity_window(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                    window: str = "7d", settings: Settings = DEFAULT) -> DataFrame:
    """The six activity counts of one window."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return reports.activity_window(state, day, window, settings)


def risk_window(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                window: str = "7d", settings: Settings = DEFAULT) -> DataFrame:
    """The three risk counts of one window."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return reports.risk_window(state, day, window, settings)


def approx_activity_report(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Activity report whose overall counts come from HyperLogLog sketches."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return reports.activity_report(state, day, settings, approximate=True)


def approx_risk_report(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Risk report whose overall counts come from HyperLogLog sketches."""
    state, day = _state_at(spark, tables_dir, report_date, settings)
    return reports.risk_report(state, day, settings, approximate=True)


def activity_report_compat(spark: SparkSession, tables_dir: str, day: int | None = None) -> DataFrame:
    """Activity report of the rebuilt state under the legacy settings."""
    state, day = _rebuilt(spark, tables_dir, day, LEGACY)
    return reports.activity_report(state, day, LEGACY)


def risk_report_compat(spark: SparkSession, tables_dir: str, day: int | None = None) -> DataFrame:
    """Risk report of the rebuilt state under the legacy settings."""
    state, day = _rebuilt(spark, tables_dir, day, LEGACY)
    return reports.risk_report(state, day, LEGACY)


def legacy_reports(spark: SparkSession, tables_dir: str, day: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Activity and risk report under the legacy settings, both of one rebuilt state."""
    state, day = _rebuilt(spark, tables_dir, day, LEGACY)
    state = saved(state, "legacy_state")
    return reports.activity_report(state, day, LEGACY), reports.risk_report(state, day, LEGACY)


def compare_legacy_reports(spark: SparkSession, tables_dir: str, activity_csv: str, risk_csv: str,
                           day: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Counts in an older job's two headerless report files that differ from the reports of the rebuilt state."""
    state, day = _rebuilt(spark, tables_dir, day, settings)
    state = saved(state, "rebuilt_state")  # both reports read it
    activity = migration.count_differences(
        read_report_csv(spark, activity_csv, ACTIVITY_SCHEMA), reports.activity_report(state, day, settings),
        "activity", settings)
    risk = migration.count_differences(
        read_report_csv(spark, risk_csv, RISK_SCHEMA), reports.risk_report(state, day, settings), "risk", settings)
    return activity.unionByName(risk)


def risk_report_any_flag(spark: SparkSession, tables_dir: str, day: int | None = None) -> DataFrame:
    """Risk report where any flagged event of a day flags the key for that day."""
    settings = DEFAULT.with_(daily_flag="any")
    state, day = _rebuilt(spark, tables_dir, day, settings)
    return reports.risk_report(state, day, settings)


def report_law_check(spark: SparkSession, tables_dir: str, report_date: int | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Violations of the laws every correct activity and risk report keeps.

    Each law reads both reports, so they are computed once and written first.
    """
    state, day = _state_at(spark, tables_dir, report_date, settings)
    out, written = workspace(spark, "report_laws"), []
    for name, rows_of in (("activity", reports.activity_report_rows), ("risk", reports.risk_report_rows)):
        rows = rows_of(state, day, settings=settings)
        rows.write.parquet(f"{out}/{name}")
        written.append(spark.read.schema(rows.schema).parquet(f"{out}/{name}"))
    return quality.report_law_violations(*written, settings.overall_label)


# ----------------------------------------------------------------------------- daily runs


def _daily_job(spark, tables_dir, out_dir, settings=DEFAULT, job="daily") -> DailyJob:
    return daily_job(spark, tables_dir, out_dir or workspace(spark, job), settings)


def daily_job(spark: SparkSession, tables_dir: str, root: str, settings: Settings = DEFAULT) -> DailyJob:
    """The daily job over a folder of tables, starting from their stored snapshots and writing under root."""

    def base_day(day: int) -> int | None:
        if _has_state_rows(spark, tables_dir, day, settings):
            return day
        return snapshot_day_on_or_before(spark, tables_dir, day, settings)

    return DailyJob(spark, tables_dir, root, stored_state(spark, tables_dir, settings), settings, base_day)


def catch_up_from_files(spark: SparkSession, tables_dir: str, landing: str, out_dir: str,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Take in raw feed files that landed since the last run; the state of the newest day.

    Files lie in landing/<feed>/dt=yyyyMMdd/ and count once, late ones too.
    Snapshots, both reports and reject counts of every changed day are written
    under out_dir; the first run starts from the stored snapshot in tables_dir.
    """
    base = newest_snapshot_day(spark, tables_dir)
    state = stored_state(spark, tables_dir, settings, base)
    job = FeedIntake(spark, landing, out_dir, state, base, settings)
    day = job.catch_up()
    return job.store.read(day) if day else state


def run_daily(spark: SparkSession, tables_dir: str, day: int | None = None,
              out_dir: str | None = None, allow_gap: bool = False,
              settings: Settings = DEFAULT) -> DataFrame:
    """One arrival day: new snapshot (returned), report files and reject counts written."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    return _daily_job(spark, tables_dir, out_dir, settings).run_day(day, allow_gap)


def advance_state(spark: SparkSession, tables_dir: str, day: int | None = None,
                  out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Upsert one day's observations into the previous state; writes partition dt=day."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    job = _daily_job(spark, tables_dir, out_dir, settings, "advance_state")
    previous = job.previous_state(day)
    delta = _daily_delta(observations(spark, tables_dir, day, settings), settings, day)
    state = job.merge(previous, delta, day)
    job.store.write(state, day)
    return job.store.read(day)


def rerun_day(spark: SparkSession, tables_dir: str, day: int | None = None,
              out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Run the daily job for a day twice into one place; the second run replaces the first."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    job = _daily_job(spark, tables_dir, out_dir, settings, "rerun_day")
    job.run_day(day)
    return job.run_day(day)


def backfill_days(spark: SparkSession, tables_dir: str, first: int | None = None,
                  last: int | None = None, out_dir: str | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Daily runs for every feed day first..last in date order; all snapshots returned."""
    days = feed_days(spark, tables_dir)
    first = first if first is not None else days[0]
    last = last if last is not None else days[-1]
    return _daily_job(spark, tables_dir, out_dir, settings, "backfill").backfill(first, last)


def _series(spark, tables_dir, first, last, out_dir, settings, name) -> DataFrame:
    days = feed_days(spark, tables_dir)
    first = first if first is not None else days[0]
    last = last if last is not None else days[-1]
    job = _daily_job(spark, tables_dir, out_dir, settings, f"{name}_series")
    job.backfill(first, last)
    return job.report(name, day_range(first, last))


def activity_report_series(spark: SparkSession, tables_dir: str, first: int | None = None,
                           last: int | None = None, out_dir: str | None = None,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Activity reports of every day of a range, from the backfilled snapshots."""
    return _series(spark, tables_dir, first, last, out_dir, settings, "activity")


def risk_report_series(spark: SparkSession, tables_dir: str, first: int | None = None,
                       last: int | None = None, out_dir: str | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Risk reports of every day of a range, from the backfilled snapshots."""
    return _series(spark, tables_dir, first, last, out_dir, settings, "risk")


# ----------------------------------------------------------------------------- access log


def _requests(spark, tables_dir, days=None) -> DataFrame:
    return stability.read_requests(select_days(read_table(spark, tables_dir, "access_log"), days))


def _thresholds(spark, tables_dir) -> stability.Thresholds:
    return stability.read_thresholds(read_table(spark, tables_dir, "uri_timeouts"))


def read_requests(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Access-log request rows (dt, uri, organization, cost) in either layout."""
    return _requests(spark, tables_dir, days)


def read_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The endpoint timeout list, one row per URI; conflicting entries fail the job."""
    return _thresholds(spark, tables_dir).table


def flag_overtime(spark: SparkSession, tables_dir: str, days=None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Each request with its timeout and whether it ran over."""
    return stability.flag_overtime(_requests(spark, tables_dir, days), _thresholds(spark, tables_dir),
                                   settings)


def stability_report(spark: SparkSession, tables_dir: str, days=None, out_dir: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Mean latency, requests and timeouts per endpoint and tenant plus per endpoint ('all').

    Written as one CSV file with a header; returned as read back.
    """
    flagged = stability.flag_overtime(_requests(spark, tables_dir, days),
                                      _thresholds(spark, tables_dir), settings)
    return _written_stability(spark, flagged, out_dir, settings)


def _written_stability(spark, flagged, out_dir, settings) -> DataFrame:
    report = stability.stability_report(flagged, settings)
    path = f"{out_dir or workspace(spark, 'stability_report')}/stability_report"
    write_report_csv(report, path, header=True)
    schema = T.StructType([
        T.StructField("URI", T.StringType()), T.StructField("organization", T.StringType()),
        T.StructField("avg_time_consuming", T.DoubleType()), T.StructField("event_cnt", T.LongType()),
        T.StructField("overtime_cnt", T.LongType()),
    ])
    return read_report_csv(spark, path, schema, header=True)


def stability_report_from_files(spark: SparkSession, log_path: str, timeouts_path: str,
                                out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The stability report straight from raw text files.

    log_path holds the access log, one request per line. timeouts_path holds
    lines of an endpoint, a tab and its timeout; a line without a number there
    fails the job, as two different timeouts for one endpoint do.
    """
    log = spark.read.text(log_path).select(F.lit(None).cast("int").alias("dt"), F.col("value").alias("line"))
    fields = F.split("value", "\t")
    timeout = F.get(fields, F.lit(1)).try_cast("double")
    problem = F.concat(F.lit("no timeout in line: "), F.col("value"))
    timeouts = spark.read.text(timeouts_path).select(
        F.get(fields, F.lit(0)).alias("uri"),
        F.when(timeout.isNull(), F.raise_error(problem).cast("double")).otherwise(timeout).alias("timeout"),
    )
    flagged = stability.flag_overtime(stability.read_requests(log), stability.read_thresholds(timeouts), settings)
    return _written_stability(spark, flagged, out_dir, settings)


def stability_report_by_day(spark: SparkSession, tables_dir: str,
                            settings: Settings = DEFAULT) -> DataFrame:
    """The stability report of each log day separately."""
    flagged = stability.flag_overtime(_requests(spark, tables_dir), _thresholds(spark, tables_dir),
                                      settings)
    return stability.stability_report_by_day(flagged, settings)


def stability_latency_percentiles(spark: SparkSession, tables_dir: str, days=None,
                                  accuracy: int = 10_000,
                                  settings: Settings = DEFAULT) -> DataFrame:
    """p50/p95/p99 latency per endpoint and tenant, and per endpoint over all tenants."""
    return stability.latency_percentiles(_requests(spark, tables_dir, days), accuracy, settings)


def unmatched_endpoints(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Request paths without a timeout entry, with requests, tenants and largest cost."""
    return stability.unmatched_endpoints(_requests(spark, tables_dir), _thresholds(spark, tables_dir),
                                         settings)


def extract_request_log(spark: SparkSession, tables_dir: str, days=None,
                        out_dir: str | None = None) -> DataFrame:
    """Usable request lines saved as a plain text log per day; returned as read back."""
    log = select_days(read_table(spark, tables_dir, "access_log"), days)
    kept = stability.keep_request_lines(log)
    path = f"{out_dir or workspace(spark, 'request_log')}/request_log"
    write_lines(kept, path, partition_by=["dt"])
    return read_day_lines(spark, path)


def export_endpoint_jsonl(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Per-endpoint, per-tenant aggregates as JSON lines (uri, org, cost, uricnt, timeoutcnt)."""
    flagged = stability.flag_overtime(_requests(spark, tables_dir), _thresholds(spark, tables_dir),
                                      settings)
    rows = stability.stability_rows(flagged, settings=settings).where(~F.col("_overall"))
    lines = rows.select(json_line({
        "uri": "URI", "org": "organization", "cost": "avg_time_consuming",
        "uricnt": "event_cnt", "timeoutcnt": "overtime_cnt",
    }).alias("line"))
    path = f"{out_dir or workspace(spark, 'endpoint_jsonl')}/endpoints"
    write_lines(lines, path)
    schema = "uri string, org string, cost double, uricnt bigint, timeoutcnt bigint"
    back = read_lines(spark, path)
    return back.select(F.from_json("line", schema).alias("r"), "line").select("r.*", "line")


def export_entity_jsonl(spark: SparkSession, tables_dir: str, day: int | None = None,
                        out_dir: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Reduced daily IP and phone records as JSON lines with string values."""
    day = day if day is not None else _first_feed_day(spark, tables_dir)
    reduced = _daily_any_risk(observations(spark, tables_dir, day, settings))
    flag = F.col("is_black").cast("string")
    time = F.col("ts_ms").cast("string")
    ip_line = json_line({"org": "organization", "ip": "entity_id", "time": time, "isblack": flag})
    phone_line = json_line({"org": "organization", "phone": "entity_id", "time": time,
                            "phoneblack": flag})
    lines = reduced.select(
        "kind", F.when(F.col("kind") == "ip", ip_line).otherwise(phone_line).alias("line")
    )
    path = f"{out_dir or workspace(spark, 'entity_jsonl')}/entities"
    write_lines(lines, path, partition_by=["kind"])
    return read_partitioned_lines(spark, path, "kind", "string")


def stability_report_compat(spark: SparkSession, tables_dir: str,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Stability report with the legacy job's field rules, for migration comparison.

    The legacy job cut every key=value field at its second '=', so JSON
    containing '=' lost its tail, and it computed in single-precision floats.
    Unknown endpoints have timeout 0.
    """
    requests = stability.read_requests_legacy(read_table(spark, tables_dir, "access_log"))
    return stability.stability_report_legacy(requests, _thresholds(spark, tables_dir), settings)


# ----------------------------------------------------------------------------- investigations


def linked_account_groups(spark: SparkSession, tables_dir: str, min_days: int = 2,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Accounts of a tenant connected through shared devices and phones, with how many of them are flagged."""
    ae = read_ae(spark, tables_dir, None, settings)
    events = ae.unionByName(read_captcha(spark, tables_dir, None, settings), allowMissingColumns=True)
    return linked_accounts.linked_account_groups(events, min_days, settings)


def write_activity_summaries(spark: SparkSession, tables_dir: str, path: str, settings: Settings = DEFAULT) -> None:
    """Store one summary of active identifiers for each day, tenant and kind."""
    observed = observations(spark, tables_dir, None, settings)
    activity_periods.daily_summaries(observed).write.mode("overwrite").partitionBy("day").parquet(path)


def activity_between(spark: SparkSession, tables_dir: str, period: tuple[int, int] = (20261102, 20261108),
                     compared: tuple[int, int] = (20261109, 20261114), summaries: str | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Identifiers active in a past period, in a second one and in both, from stored summaries.

    summaries: folder of write_activity_summaries; without it, new ones are written first.
    """
    path = summaries or workspace(spark, "activity-summaries")
    if not summaries:
        write_activity_summaries(spark, tables_dir, path, settings)
    stored = spark.read.schema("organization string, kind string, seen binary, day long").parquet(path)
    return activity_periods.activity_between(stored, period, compared, settings)


def flags_at_event(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   settings: Settings = DEFAULT) -> DataFrame:
    """For every event, whether its account, IP and phone were already flagged when it happened.

    The day of each identifier's first flag is written under out_dir.
    """
    base = newest_snapshot_day(spark, tables_dir)
    events = feeds.kept_events(parsed_feeds(spark, tables_dir, None, settings))
    snapshot = stored_state(spark, tables_dir, settings, base)
    path = f"{out_dir or workspace(spark, 'flags_at_event')}/first_flags"
    days = flag_history.first_flag_days(snapshot, _observations_of(events, settings), base, settings)
    days.write.mode("overwrite").parquet(path)
    return flag_history.flags_at_event(events, spark.read.schema(days.schema).parquet(path), base)


def flagged_networks(spark: SparkSession, tables_dir: str, day: int | None = None, one_in: int = 50,
                     settings: Settings = DEFAULT) -> DataFrame:
    """The smallest networks that hold at least a one_in-th of all flagged IPs."""
    return networks.flagged_networks(rebuild_state(spark, tables_dir, day, settings), one_in)


def latency_shifts(spark: SparkSession, tables_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Per endpoint, the day its latency changed for good and a timeout proposed from the requests since.

    log: request rows (dt, uri, cost) to use in place of the stored access log.
    """
    requests = log if log is not None else _requests(spark, tables_dir)
    return shifts.latency_shifts(requests, _thresholds(spark, tables_dir).table)


def feed_schema_history(spark: SparkSession, tables_dir: str, days=None) -> DataFrame:
    """Keys of each feed and day with their types, and which appeared, vanished or changed type."""
    return feed_schema.feed_schema_history(feeds.all_feed_lines(spark, tables_dir, days))
