"""Distinct identifiers active in any past period, from stored daily summaries.

A summary is a theta sketch of a few ten kilobytes at most for each day, tenant
and kind of identifier. Sketches of different days can be united and
intersected, so any period and the overlap of two periods are answered without
the feeds, within a few percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, KINDS, Settings
from riskledger.functions.columns import epoch_day

# Sketches keep 2^13 identifiers: one standard error is about 1.1 percent.
SKETCH_SIZE = 13


def daily_summaries(observations: DataFrame) -> DataFrame:
    """observations -> (day, organization, kind, seen): day counts from 1970-01-01 UTC, by the time of the event."""
    timed = observations.where(F.col("ts_ms").isNotNull()).withColumn("day", epoch_day(F.col("ts_ms")))
    return timed.groupBy("day", "organization", "kind").agg(
        F.theta_sketch_agg("entity_id", SKETCH_SIZE).alias("seen")
    )


def _day_number(day: int) -> Column:
    return F.unix_date(F.to_date(F.lit(str(day)), "yyyyMMdd"))


def activity_between(
    summaries: DataFrame, period: tuple[int, int], compared: tuple[int, int], settings: Settings = DEFAULT
) -> DataFrame:
    """Identifiers active in a period, in a second one, and in both: per tenant and kind, and per kind over all tenants.

    Periods are pairs of days (yyyyMMdd), both included; they may overlap. The
    rows over all tenants are always there and have overall = true.
    """
    inside = [F.col("day").between(_day_number(first), _day_number(last)) for first, last in (period, compared)]
    rows = summaries.where(inside[0] | inside[1])
    united = [F.theta_union_agg(F.when(i, F.col("seen")), SKETCH_SIZE).alias(n) for i, n in zip(inside, ("a", "b"))]
    by_tenant = rows.groupBy("organization", "kind").agg(*united).withColumn("overall", F.lit(False))
    kinds = rows.sparkSession.createDataFrame([(kind,) for kind in KINDS], "kind string")
    overall = kinds.join(rows.groupBy("kind").agg(*united), "kind", "left").select(
        F.lit(settings.overall_label).alias("organization"), "kind", "a", "b", F.lit(True).alias("overall")
    )
    both = F.theta_intersection("a", "b")
    counts = {"active_cnt": F.col("a"), "compared_cnt": F.col("b"), "both_cnt": both}
    return by_tenant.union(overall).select(
        "organization", "overall", "kind",
        *[F.coalesce(F.theta_sketch_estimate(c), F.lit(0)).cast("long").alias(name) for name, c in counts.items()],
    )
