"""Cumulative entity state: snapshots, daily reduction, merge and rebuild.

State is one long table, unique on (organization, kind, entity_id) within a
day `dt`:

    organization, kind, entity_id, last_active_ms, os, is_black, dt

Keys never expire, last_active_ms and is_black only rise, and a device's OS
never changes once stored. Each of these is a max / first-by-day fold, so a
day-by-day chain and a one-pass rebuild over all days give the same rows. A
day's observations are first reduced to one row per key with a hash
aggregation (map-side partial aggregation collapses a key seen millions of
times in a day, such as an emulator device id or a shared proxy IP, before
the shuffle); the reduced day then meets the previous state in one full
outer join on the key, which reads a bucketed snapshot without shuffling it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, RISK_KINDS, Settings
from riskledger.functions.columns import clean_id

KEY = ("organization", "kind", "entity_id")
STATE_COLUMNS = ("organization", "kind", "entity_id", "last_active_ms", "os", "is_black", "dt")
DELTA_COLUMNS = ("dt", "organization", "kind", "entity_id", "ts_ms", "os", "is_black")


def _digits_or_null(c):
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("bigint"))


def convert_state(device: DataFrame, token: DataFrame, ip: DataFrame, phone: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """The four stored per-kind snapshots as one clean long state table.

    Drops rows with a NULL organization or a placeholder identifier, reads
    times that are digit strings (else NULL), reduces stored flags to 0/1 (a
    stored 2 is not a flag), and keeps one row per (dt, organization, kind,
    entity_id): the latest time (NULL lowest), then flag 1, then "ios" over
    "android" over NULL. Identifiers keep their exact text.
    """
    zero = F.lit(0)
    parts = [
        device.select("organization", F.lit("smid").alias("kind"), F.col("smid").alias("entity_id"),
                      F.col("i_smid_last_active_time").alias("_time"), F.col("smid_os").alias("os"),
                      zero.alias("is_black"), "dt"),
        token.select("organization", F.lit("tokenid").alias("kind"), F.col("tokenid").alias("entity_id"),
                     F.col("i_tokenid_last_active_time").alias("_time"), F.lit(None).cast("string").alias("os"),
                     "is_black", "dt"),
        ip.select("organization", F.lit("ip").alias("kind"), F.col("ip").alias("entity_id"),
                  F.col("i_ip_last_active_time").alias("_time"), F.lit(None).cast("string").alias("os"),
                  "is_black", "dt"),
        phone.select("organization", F.lit("phone").alias("kind"), F.col("phone").alias("entity_id"),
                     F.col("i_phone_last_active_time").alias("_time"), F.lit(None).cast("string").alias("os"),
                     "is_black", "dt"),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(
        F.col("organization").isNotNull() & clean_id(F.col("entity_id"), settings.placeholders).isNotNull()
    ).select(
        "dt", "organization", "kind", "entity_id",
        _digits_or_null(F.col("_time")).alias("last_active_ms"),
        F.col("os"),
        F.when(F.col("is_black") == 1, F.lit(1)).otherwise(F.lit(0)).alias("is_black"),
    )
    best = F.max(F.struct("last_active_ms", "is_black", "os")).alias("_m")
    # Partition by identifier, not by tenant: the de-duplication (keyed by
    # tenant and identifier) needs no further shuffle, and neither does a
    # later fold of each identifier across tenants (the overall report
    # counts), so a report shuffles the stored state once.
    rows = rows.repartition("dt", "kind", "entity_id")
    return rows.groupBy("dt", *KEY).agg(best).select(
        *KEY,
        F.col("_m.last_active_ms").alias("last_active_ms"),
        F.col("_m.os").alias("os"),
        F.col("_m.is_black").alias("is_black"),
        "dt",
    )


def state_as_of(state: DataFrame, day: int) -> DataFrame:
    """Rows of the newest snapshot dated on or before day (none if there is none)."""
    eligible = state.where(F.col("dt") <= F.lit(day))
    newest = eligible.agg(F.max("dt").alias("_as_of"))
    # One-row aggregate: broadcasting it is always safe.
    return eligible.join(F.broadcast(newest), F.col("dt") == F.col("_as_of")).select(*STATE_COLUMNS)


def _os_codes(settings: Settings) -> list[str]:
    """OS values in ascending order; an observation's OS code is its position + 1 (NULL is 0)."""
    return sorted(settings.mobile_os)


def daily_delta(observations: DataFrame, settings: Settings = DEFAULT,
                day: int | None = None) -> DataFrame:
    """One row per (dt, organization, kind, entity_id): the day's latest time with its values.

    With `day`, the observations must all be of that day; they are grouped by
    the key alone, so the result is already partitioned the way the merge
    join on the key needs it and the day is reduced with a single shuffle.

    The latest observation decides the OS and, under daily_flag="latest", the
    flag; equal times prefer flag 1 and then the greater OS ("ios" over
    "android"). With no time at all, flag 1 (and "ios") win if any observation
    has them. Under daily_flag="any" the flag is 1 when any observation of the
    day is flagged.

    The ordering key (time, flag, OS) is packed into one exact number so the
    reduction is a hash aggregation with map-side combining: a key seen
    millions of times in a day is collapsed before it is shuffled. Times too
    large for a packed bigint take the same way as decimals, which cost more.
    Observation OS values must be NULL or one of settings.mobile_os, which the
    feed parser guarantees.
    """
    names = _os_codes(settings)
    width = len(names) + 1
    os_code = F.lit(0)
    for i, name in enumerate(names):
        os_code = F.when(F.col("os") == F.lit(name), F.lit(i + 1)).otherwise(os_code)
    code = F.col("is_black").cast("int") * F.lit(width) + os_code
    step = 2 * width
    ts_ms = F.col("ts_ms")
    most = (2**63 - 1) // step - 1
    near = ts_ms.between(-most, most)
    aggs = [
        F.max(F.when(near, ts_ms * F.lit(step) + code)).alias("_p"),
        F.max(F.when(~near, ts_ms.cast("decimal(38,0)") * F.lit(step) + code)).alias("_far"),
        F.max(F.when(ts_ms.isNull(), code)).alias("_c"),
    ]
    if settings.daily_flag == "any":
        aggs.append(F.max("is_black").alias("_any"))
    by_day = [] if day is not None else ["dt"]
    grouped = observations.groupBy(*by_day, *KEY).agg(*aggs)
    far_ts = F.floor(F.col("_far") / F.lit(step))
    is_far = F.col("_far").isNotNull() & (F.col("_p").isNull() | (F.col("_far") > 0))
    near_code = F.pmod("_p", F.lit(step))
    near_ts = F.call_function("div", F.col("_p") - near_code, F.lit(step))
    ts = F.when(is_far, far_ts.cast("long")).otherwise(near_ts)
    best = F.coalesce(
        F.when(is_far, (F.col("_far") - far_ts * F.lit(step)).cast("int")).otherwise(near_code.cast("int")), F.col("_c")
    )
    flag_code = F.floor(best / F.lit(width)).cast("int")
    os_of = F.lit(None).cast("string")
    for i, name in enumerate(names):
        os_of = F.when(best % F.lit(width) == F.lit(i + 1), F.lit(name)).otherwise(os_of)
    flag = F.col("_any") if settings.daily_flag == "any" else flag_code
    dt = F.lit(day).cast("int").alias("dt") if day is not None else F.col("dt")
    return grouped.select(
        dt, *KEY,
        ts.alias("ts_ms"),
        os_of.alias("os"),
        flag.cast("int").alias("is_black"),
    )


def daily_any_risk(observations: DataFrame) -> DataFrame:
    """IP and phone keys of a day: latest time, flagged if any observation was."""
    obs = observations.where(F.col("kind").isin("ip", "phone"))
    return obs.groupBy("dt", *KEY).agg(
        F.max("ts_ms").alias("ts_ms"), F.max("is_black").cast("int").alias("is_black")
    ).select("dt", *KEY, "ts_ms", "is_black")


def merge_state(previous: DataFrame, deltas: DataFrame, day: int) -> DataFrame:
    """Upsert daily deltas (of one or many days) into a previous state, giving state at day.

    last_active_ms is the maximum of all times (NULLs ignored); is_black is 1
    when the stored flag or any day's flag is 1; the OS is the stored one when
    set, else the one of the earliest day that has one. This general form
    also tolerates repeated keys in either input; the jobs use the cheaper
    merge_day and fold_days, which give the same rows on unique inputs.
    """
    old = previous.select(
        *KEY, F.col("last_active_ms").alias("_ts"), "os", "is_black", F.lit(0).alias("_rank"),
    )
    new = deltas.select(
        *KEY, F.col("ts_ms").alias("_ts"), "os", "is_black", F.col("dt").alias("_rank"),
    )
    rows = old.unionByName(new)
    first_os = F.min(F.when(F.col("os").isNotNull(), F.struct("_rank", "os"))).alias("_os")
    merged = rows.groupBy(*KEY).agg(
        F.max("_ts").alias("last_active_ms"), first_os, F.max("is_black").alias("is_black")
    )
    return merged.select(
        *KEY, "last_active_ms", F.col("_os.os").alias("os"),
        F.col("is_black").cast("int").alias("is_black"), F.lit(day).cast("int").alias("dt"),
    )


def merge_day(previous: DataFrame, delta: DataFrame, day: int,
              buckets: int | None = None) -> DataFrame:
    """Upsert one day's delta into a previous state, giving state at day.

    Same result as merge_state for a single day, for inputs that are unique
    on the key (a state and a daily delta always are). Written as a full
    outer join on the key instead of a union: when `previous` is a snapshot
    stored bucketed by the key (SnapshotStore), its scan already has the
    join's partitioning, so only the day's delta is shuffled and the state,
    by far the larger side, is read in place. buckets: the bucket count of
    such a snapshot when it may differ from the session's shuffle partitions;
    the delta is then shuffled to match it, never the state to match the
    delta.
    """
    old = previous.select(
        *KEY, F.col("last_active_ms").alias("_old_ts"), F.col("os").alias("_old_os"),
        F.col("is_black").alias("_old_flag"),
    )
    new = delta.select(
        *KEY, F.col("ts_ms").alias("_new_ts"), F.col("os").alias("_new_os"),
        F.col("is_black").alias("_new_flag"),
    )
    if buckets:
        new = new.repartition(buckets, *KEY)
    joined = old.join(new, list(KEY), "full")
    return joined.select(
        *KEY,
        F.greatest("_old_ts", "_new_ts").alias("last_active_ms"),
        F.coalesce("_old_os", "_new_os").alias("os"),
        F.greatest("_old_flag", "_new_flag").cast("int").alias("is_black"),
        F.lit(day).cast("int").alias("dt"),
    )


def advance_state(previous: DataFrame, observations: DataFrame, day: int,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Previous state plus the observations of feed day `day` give the state at `day`."""
    day_obs = observations.where(F.col("dt") == F.lit(day))
    return merge_day(previous, daily_delta(day_obs, settings, day), day)


def fold_days(deltas: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Daily deltas of many days folded to one row per key, in the delta schema.

    ts_ms is the latest time, is_black is 1 when any day flagged the key, and
    the OS is the one of the earliest day that has one (dt is the newest day).
    Delta OS values are NULL or one of settings.mobile_os, so the first OS is
    a packed (day, OS code) minimum and the fold is a hash aggregation.
    """
    names = _os_codes(settings)
    width = len(names) + 1
    os_code = F.lit(0)
    for i, name in enumerate(names):
        os_code = F.when(F.col("os") == F.lit(name), F.lit(i + 1)).otherwise(os_code)
    first = F.when(os_code > 0, F.col("dt").cast("long") * F.lit(width) + os_code)
    folded = deltas.groupBy(*KEY).agg(
        F.max("dt").alias("dt"),
        F.max("ts_ms").alias("ts_ms"),
        F.max("is_black").alias("is_black"),
        F.min(first).alias("_first"),
    )
    os_of = F.lit(None).cast("string")
    for i, name in enumerate(names):
        os_of = F.when(F.col("_first") % F.lit(width) == F.lit(i + 1), F.lit(name)).otherwise(os_of)
    return folded.select(
        "dt", *KEY, "ts_ms", os_of.alias("os"), F.col("is_black").cast("int").alias("is_black"),
    )


def rebuild_state(snapshot: DataFrame, observations: DataFrame, day: int,
                  settings: Settings = DEFAULT) -> DataFrame:
    """State at `day` in one pass over a stored snapshot and every feed day up to `day`.

    Equals walking advance_state day by day: the daily reduction keeps each
    day's own latest-event flag, and the fold over days is a maximum. Both
    reductions are hash aggregations; the folded keys then meet the snapshot
    in one key join, as in a daily merge.
    """
    obs = observations.where(F.col("dt") <= F.lit(day))
    return merge_day(snapshot, fold_days(daily_delta(obs, settings), settings), day)


def state_changes(previous: DataFrame, observations: DataFrame, day: int,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Keys that the update of `day` created (insert) or changed (update), with old values.

    Only keys seen on `day` can change, so the day's delta is joined to the
    previous state keeping the delta side; the merged values follow the
    daily merge (merge_day).
    """
    day_obs = observations.where(F.col("dt") == F.lit(day))
    old = previous.select(
        *KEY, F.col("last_active_ms").alias("prev_last_active_ms"), F.col("os").alias("prev_os"),
        F.col("is_black").alias("prev_is_black"), F.lit(True).alias("_had"),
    )
    new = daily_delta(day_obs, settings, day).select(
        *KEY, F.col("ts_ms").alias("_new_ts"), F.col("os").alias("_new_os"),
        F.col("is_black").alias("_new_flag"),
    )
    joined = new.join(old, list(KEY), "left")
    had = F.coalesce(F.col("_had"), F.lit(False))
    merged = joined.select(
        *KEY, had.alias("_had"),
        F.greatest("prev_last_active_ms", "_new_ts").alias("last_active_ms"),
        F.greatest("prev_is_black", "_new_flag").cast("int").alias("is_black"),
        F.coalesce("prev_os", "_new_os").alias("os"),
        "prev_last_active_ms", F.col("prev_is_black").cast("int").alias("prev_is_black"), "prev_os",
    )
    changed = (
        ~F.col("last_active_ms").eqNullSafe(F.col("prev_last_active_ms"))
        | ~F.col("is_black").eqNullSafe(F.col("prev_is_black"))
        | ~F.col("os").eqNullSafe(F.col("prev_os"))
    )
    return merged.where(~F.col("_had") | changed).select(
        *KEY,
        F.when(F.col("_had"), F.lit("update")).otherwise(F.lit("insert")).alias("change"),
        "last_active_ms", "is_black", "os", "prev_last_active_ms", "prev_is_black",
    )


def flagged_entities(state: DataFrame, window_start_ms=None) -> DataFrame:
    """Flagged accounts, IPs and phones, optionally only those active since window_start_ms."""
    rows = state.where((F.col("is_black") == 1) & F.col("kind").isin(*RISK_KINDS))
    if window_start_ms is not None:
        rows = rows.where(F.col("last_active_ms") >= window_start_ms)
    return rows.select(*KEY, "last_active_ms")
