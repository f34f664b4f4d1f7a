"""When accounts, IPs and phones were first flagged, and whether they already were at each event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, RISK_KINDS, Settings
from riskledger.functions.columns import epoch_day, yyyymmdd_to_date
from riskledger.operators.state import KEY, daily_delta
from riskledger.sources.tables import shift_day


def first_flag_days(snapshot: DataFrame, observations: DataFrame, base_day: int, settings: Settings = DEFAULT) -> DataFrame:
    """(organization, kind, entity_id, flagged_dt): the day of the first state that flags an identifier.

    snapshot is the state of base_day; observations are those of all later feed
    days. A flag never clears, so one day tells an identifier's whole history.
    """
    stored = snapshot.where(F.col("is_black") == 1).select(*KEY, F.lit(base_day).alias("dt"))
    flagged = daily_delta(observations, settings).where(F.col("is_black") == 1)
    later = flagged.select(*KEY, F.greatest("dt", F.lit(shift_day(base_day, 1))).alias("dt"))
    return stored.union(later).groupBy(*KEY).agg(F.min("dt").alias("flagged_dt"))


def flags_at_event(events: DataFrame, flag_days: DataFrame, base_day: int) -> DataFrame:
    """For every event, whether its account, IP and phone were flagged before it happened and before it arrived.

    An event looks at the newest daily state that is older than both its
    arrival day and the UTC day of its time, so nothing learned from it or
    after it counts. The flag is NULL without an identifier or a time, and
    where that state would be older than base_day, the first one.
    """
    day = lambda c: F.unix_date(yyyymmdd_to_date(c))
    seen = F.least(day(F.col("dt")).cast("long"), epoch_day(F.col("ts_ms")))
    known = F.col("ts_ms").isNotNull() & (seen > day(F.lit(base_day)))
    rows = events.select("source", "dt", "organization", "ts_ms", *RISK_KINDS, seen.alias("_seen"), known.alias("_known"))
    for kind in RISK_KINDS:
        flags = flag_days.where(F.col("kind") == kind).select(
            "organization", F.col("entity_id").alias(kind), day(F.col("flagged_dt")).alias("_flagged")
        )
        flag = F.when(F.col("_known") & F.col(kind).isNotNull(), F.coalesce(F.col("_flagged") < F.col("_seen"), F.lit(False)))
        rows = rows.join(flags, ["organization", kind], "left").withColumn(f"{kind}_flag", flag.cast("int")).drop("_flagged")
    return rows.select(
        "source", "dt", "organization", "ts_ms", "tokenid", "ip", "phone", "tokenid_flag", "ip_flag", "phone_flag"
    )
