"""Activity and risk reports over the entity state.

Both reports count distinct identifiers per tenant and overall, for 1, 7 and
30 days and in total. Two facts keep the plans small:

* State is unique on (organization, kind, entity_id), so a tenant's distinct
  count is a plain count over its rows: they are counted by kind, OS and the
  windows they fall in, partially aggregated on the map side, so a giant tenant
  costs no more than a small one, and each column adds up some of those counts.
* An identifier is active overall when its latest time in any tenant falls
  in the window. One group-by on (date, kind, entity_id) folds each identifier
  to the windows it is active in (all rows, android rows, ios rows); a global
  aggregate then counts them. That is the only shuffle that carries identifiers, and it
  is keyed by the identifier, so no tenant can skew it.

Every column of a report comes out of those two aggregates; there are no
joins between metrics. Windows start at local midnight (settings.time_zone)
of D-(N-1) and have no upper bound. The overall row exists for every report
date, even on empty input, and a tenant literally named like the overall label
keeps its own row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, RISK_KINDS, Settings
from riskledger.functions.columns import day_start_ms

# Column order of the activity report: the 1d block lists smid first, the
# other windows list ios first.
ACTIVITY_ORDER_1D = ("smid", "ip", "phone", "android", "ios", "tokenid")
ACTIVITY_ORDER_LATER = ("ios", "android", "smid", "ip", "phone", "tokenid")
RISK_ORDER = ("ip", "phone", "tokenid")
WINDOWS = ("1d", "7d", "30d", "total")


def activity_column(metric: str, window: str) -> str:
    return f"i_{metric}_cnt_per_org_{window}"


def risk_column(metric: str, window: str) -> str:
    return f"i_black_{metric}_cnt_per_org_{window}"


def activity_cells() -> list[tuple[str, str]]:
    """(metric, window) of every count column of the activity report, in output order."""
    cells = [(m, "1d") for m in ACTIVITY_ORDER_1D]
    for w in WINDOWS[1:]:
        cells += [(m, w) for m in ACTIVITY_ORDER_LATER]
    return cells


def risk_cells() -> list[tuple[str, str]]:
    return [(m, w) for w in WINDOWS for m in RISK_ORDER]


def activity_columns() -> list[str]:
    return ["organization"] + [activity_column(m, w) for m, w in activity_cells()] + ["date"]


def risk_columns() -> list[str]:
    return ["organization"] + [risk_column(m, w) for m, w in risk_cells()] + ["date"]


def _window_days(window: str, settings: Settings) -> int | None:
    if window == "total":
        return None
    n = settings.windows[WINDOWS.index(window)]
    return n


def _starts(settings: Settings, extra_days: int = 0) -> list[Column]:
    """Start of each window but the last, total, for a row's report_dt."""
    days = [_window_days(window, settings) for window in WINDOWS[:-1]]
    return [day_start_ms(F.col("report_dt"), n - 1 + extra_days, settings.time_zone) for n in days]


def _with_windows(state: DataFrame, report_dates: Sequence[int], settings: Settings, extra_days: int = 0) -> DataFrame:
    """Add `_in`: bit i is set when the row's latest time falls in window i of its report date.

    The windows of the report dates start at times that are worked out once,
    not from the calendar for each row.
    """
    days = [_window_days(window, settings) for window in WINDOWS[:-1]]
    bits = F.lit(1 << (len(WINDOWS) - 1))
    for i, (n, general) in enumerate(zip(days, _starts(settings, extra_days))):
        known = F.create_map(*[
            part for d in sorted(set(report_dates))
            for part in (F.lit(int(d)), day_start_ms(F.lit(int(d)), n - 1 + extra_days, settings.time_zone))
        ])
        start = F.coalesce(F.try_element_at(known, F.col("report_dt")), general)
        inside = F.coalesce(F.col("last_active_ms") >= start, F.lit(False))
        bits = bits + F.when(inside, F.lit(1 << i)).otherwise(F.lit(0))
    return state.withColumn("_in", bits)


def _row_metric(metric: str) -> Column:
    """Which state rows a metric counts."""
    kind, os = F.col("kind"), F.col("os")
    if metric == "android":
        return (kind == "smid") & (os == "android")
    if metric == "ios":
        return (kind == "smid") & (os == "ios")
    return kind == metric


def _in_window(bits: Column, window: str) -> Column:
    return bits.bitwiseAND(F.lit(1 << WINDOWS.index(window))) != 0


def _tenant_counts(state: DataFrame, cells, name, settings: Settings) -> DataFrame:
    # Rows alike in all that the cells look at are counted first, so a row costs one count, not one for each cell.
    os = F.col("os")
    known_os = F.when(os.isin("android", "ios"), os).alias("os")
    alike = state.groupBy("report_dt", "organization", "kind", known_os, "_in").agg(F.count("*").alias("_n"))
    aggs = [
        F.sum(F.when(_row_metric(m) & _in_window(F.col("_in"), w), F.col("_n")).otherwise(F.lit(0))).alias(name(m, w))
        for m, w in cells
    ]
    return alike.groupBy("report_dt", "organization").agg(*aggs)


def _windows_per_identifier(state: DataFrame) -> DataFrame:
    """Per identifier the windows it is active in, in any tenant: of all its rows, the android and the ios ones."""
    # dt is part of the key so that state partitioned by (dt, kind, entity_id),
    # as convert_state delivers it, is folded in place.
    shift = len(WINDOWS)
    bits, os = F.col("_in"), F.col("os")
    android = F.when(os == "android", F.shiftleft(bits, shift)).otherwise(F.lit(0))
    ios = F.when(os == "ios", F.shiftleft(bits, 2 * shift)).otherwise(F.lit(0))
    return state.groupBy("dt", "report_dt", "kind", "entity_id").agg(F.bit_or(bits + android + ios).alias("_in"))


def _overall_condition(metric: str, window: str) -> Column:
    part = ("", "android", "ios").index(metric) if metric in ("android", "ios") else 0
    kind = "smid" if part else metric
    return (F.col("kind") == kind) & _in_window(F.shiftright("_in", part * len(WINDOWS)), window)


def _overall_counts(state: DataFrame, report_dates: Sequence[int], cells, name, settings: Settings,
                    extra_days: int, approximate: bool) -> DataFrame:
    if approximate:
        # Windows contain each other, so a row counts for the narrowest one it
        # falls in and all wider ones. One HyperLogLog sketch per kind, OS and
        # narrowest window takes each row once; a cell merges a few sketches.
        starts = _starts(settings, extra_days)
        band = F.lit(len(WINDOWS) - 1)
        for at in range(len(WINDOWS) - 2, -1, -1):
            band = F.when(F.col("last_active_ms") >= starts[at], F.lit(at)).otherwise(band)
        known_os = F.when(F.col("os").isin("android", "ios"), F.col("os"))
        precision = max(4, min(21, math.ceil(2 * math.log2(1.04 / settings.approx_rsd))))
        sketches = state.groupBy("report_dt", "kind", known_os.alias("os"), band.alias("_band")).agg(
            F.hll_sketch_agg("entity_id", F.lit(precision)).alias("_ids")
        )
        counts = []
        for metric, window in cells:
            part = _row_metric(metric) & (F.col("_band") <= WINDOWS.index(window))
            counts.append(F.hll_sketch_estimate(F.hll_union_agg(F.when(part, F.col("_ids")))).alias(name(metric, window)))
        return sketches.groupBy("report_dt").agg(*counts)
    per_id = _windows_per_identifier(_with_windows(state, report_dates, settings, extra_days))
    alike = per_id.groupBy("report_dt", "kind", "_in").agg(F.count("*").alias("_n"))
    aggs = [
        F.sum(F.when(_overall_condition(m, w), F.col("_n")).otherwise(F.lit(0))).alias(name(m, w)) for m, w in cells
    ]
    return alike.groupBy("report_dt").agg(*aggs)


def _report(state: DataFrame, report_dates: Sequence[int], cells, name, settings: Settings,
            extra_days: int, approximate: bool) -> DataFrame:
    spark = state.sparkSession
    value_cols = [name(m, w) for m, w in cells]
    windowed = _with_windows(state, report_dates, settings)
    tenants = _tenant_counts(windowed, cells, name, settings).withColumn("_overall", F.lit(False))
    overall = _overall_counts(state, report_dates, cells, name, settings, extra_days, approximate)
    dates = _dates_frame(spark, report_dates)
    # The date list is a parameter of a handful of days: a proven-small broadcast side.
    overall = F.broadcast(dates).join(overall, "report_dt", "left").select(
        "report_dt",
        F.lit(settings.overall_label).alias("organization"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in value_cols],
        F.lit(True).alias("_overall"),
    )
    rows = tenants.unionByName(overall)
    if settings.empty_as_null:
        shown = [F.when(F.col(c) != 0, F.col(c)).alias(c) for c in value_cols]
    else:
        shown = [F.col(c).cast("bigint").alias(c) for c in value_cols]
    return rows.select(
        "organization", *shown, F.col("report_dt").cast("int").alias("date"), "_overall"
    )


def _dates_frame(spark: SparkSession, report_dates: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(int(d),) for d in sorted(set(report_dates))], "report_dt int")


def _as_of(state: DataFrame, report_date: int | None) -> DataFrame:
    """Attach the report date: a fixed day, or each row's own snapshot day (series)."""
    col = F.lit(report_date) if report_date is not None else F.col("dt")
    return state.withColumn("report_dt", col.cast("int"))


def activity_report_rows(state: DataFrame, report_date: int | None = None,
                         report_dates: Sequence[int] | None = None,
                         settings: Settings = DEFAULT, approximate: bool = False) -> DataFrame:
    """Activity report with an `_overall` marker column (internal form).

    Pass report_date for one report on a state as of that day, or
    report_dates for a series over a state holding one snapshot per date.
    """
    dates = [report_date] if report_date is not None else list(report_dates or [])
    if not dates:
        raise ValueError("give report_date or report_dates")
    state = _as_of(state, report_date)
    return _report(state, dates, activity_cells(), activity_column, settings, 0, approximate)


def risk_report_rows(state: DataFrame, report_date: int | None = None,
                     report_dates: Sequence[int] | None = None,
                     settings: Settings = DEFAULT, approximate: bool = False) -> DataFrame:
    """Risk report with an `_overall` marker column (internal form).

    Only flagged rows count, filtered before any grouping, so the overall
    count needs flag and recency on the same tenant row. Tenants with no
    flagged key get no row; the overall row is always present.
    """
    dates = [report_date] if report_date is not None else list(report_dates or [])
    if not dates:
        raise ValueError("give report_date or report_dates")
    flagged = state.where((F.col("is_black") == 1) & F.col("kind").isin(*RISK_KINDS))
    flagged = _as_of(flagged, report_date)
    return _report(flagged, dates, risk_cells(), risk_column, settings,
                   settings.overall_extra_days, approximate)


def activity_report(state: DataFrame, report_date: int, settings: Settings = DEFAULT,
                    approximate: bool = False) -> DataFrame:
    """The 26-column activity report for one day (see module docstring)."""
    return activity_report_rows(state, report_date, settings=settings,
                                approximate=approximate).drop("_overall")


def risk_report(state: DataFrame, report_date: int, settings: Settings = DEFAULT,
                approximate: bool = False) -> DataFrame:
    """The 14-column risk report for one day."""
    return risk_report_rows(state, report_date, settings=settings,
                            approximate=approximate).drop("_overall")


def activity_report_series(states: DataFrame, report_dates: Sequence[int],
                           settings: Settings = DEFAULT) -> DataFrame:
    """Activity reports of many days from states holding one snapshot per day (dt)."""
    return activity_report_rows(states, report_dates=report_dates, settings=settings).drop("_overall")


def risk_report_series(states: DataFrame, report_dates: Sequence[int],
                       settings: Settings = DEFAULT) -> DataFrame:
    return risk_report_rows(states, report_dates=report_dates, settings=settings).drop("_overall")


def activity_window(state: DataFrame, report_date: int, window: str,
                    settings: Settings = DEFAULT) -> DataFrame:
    """The six activity counts of one window, columns named by metric."""
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {WINDOWS}")
    report = activity_report(state, report_date, settings)
    metrics = ("smid", "ip", "phone", "android", "ios", "tokenid")
    return report.select(
        "organization", F.lit(window).alias("window"),
        *[F.col(activity_column(m, window)).alias(m) for m in metrics], "date",
    )


def risk_window(state: DataFrame, report_date: int, window: str,
                settings: Settings = DEFAULT) -> DataFrame:
    """The three risk counts of one window, columns named by metric."""
    if window not in WINDOWS:
        raise ValueError(f"window must be one of {WINDOWS}")
    report = risk_report(state, report_date, settings)
    return report.select(
        "organization", F.lit(window).alias("window"),
        *[F.col(risk_column(m, window)).alias(m) for m in RISK_ORDER], "date",
    )


def window_start_ms(report_date: int, window: str, settings: Settings = DEFAULT) -> Column | None:
    """Start of a report window as an epoch-ms column (None for total)."""
    n = _window_days(window, settings)
    if n is None:
        return None
    return day_start_ms(F.lit(report_date), n - 1, settings.time_zone)
