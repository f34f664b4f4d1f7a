"""The day an endpoint's latency changed for good, and a timeout proposed from the requests since then.

Requests are first reduced to counts of equal latencies for each endpoint and
day. Splits of the days are then compared by the two-sample
Kolmogorov-Smirnov distance of those counts, so the cost of a comparison
follows the number of different latencies and not that of the requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.session import saved


def _least_cost(share: Column) -> Column:
    """Smallest cost whose rows, with all cheaper ones, meet a condition."""
    return F.min(F.when(share, F.col("cost")))


def latency_shifts(
    requests: DataFrame, thresholds: DataFrame, least_score: float = 2.2, least_gap: float = 0.1
) -> DataFrame:
    """requests (dt, uri, cost), thresholds (uri, timeout) -> one row for each endpoint.

    For each day but the endpoint's first, gap is the largest difference
    between the shares of requests up to any latency before that day (n
    requests) and from it on (m); the score is gap * sqrt(n * m / (n + m)).
    shift_dt is the day with the highest score, the earliest on ties, if both
    limits are met. median_before and median_after are the medians around it;
    without a shift, all requests count as after. proposed_timeout is the
    smallest latency that at most one request in a hundred after it exceeds.
    """
    counts = saved(requests.groupBy("uri", "dt", "cost").agg(F.count(F.lit(1)).alias("n")), "latencies")
    first = counts.groupBy("uri").agg(F.min("dt").alias("first"), F.collect_set("dt").alias("splits"))
    by_cost = counts.groupBy("uri", "cost").agg(F.collect_list(F.struct("dt", "n")).alias("days"))
    splits = by_cost.join(first, "uri").select("uri", "first", "cost", "days", F.explode("splits").alias("split"))

    def requests_where(side: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.filter("days", side), F.lit(0).cast("long"), lambda total, day: total + day["n"])

    # Dealt by split as well, or one task would sort a busy endpoint's latencies once for each of its days.
    sides = splits.where(F.col("split") > F.col("first")).select(
        "uri", "split", "cost",
        requests_where(lambda day: day["dt"] < F.col("split")).alias("a"),
        requests_where(lambda day: day["dt"] >= F.col("split")).alias("b"),
    ).repartition("uri", "split")
    group = Window.partitionBy("uri", "split")
    cheaper = group.orderBy("cost")
    shares = sides.select(
        "uri", "split", F.sum("a").over(group).alias("n"), F.sum("b").over(group).alias("m"),
        F.sum("a").over(cheaper).alias("a"), F.sum("b").over(cheaper).alias("b"),
    )
    gaps = shares.groupBy("uri", "split", "n", "m").agg(F.max(F.abs(F.col("a") / F.col("n") - F.col("b") / F.col("m"))).alias("gap"))
    score = F.col("gap") * F.sqrt(F.col("n") * F.col("m") / (F.col("n") + F.col("m")))
    best = gaps.groupBy("uri").agg(F.max(F.struct(score.alias("score"), (-F.col("split")).alias("day"), "gap")).alias("best"))
    shifted = (F.col("best.score") > least_score) & (F.col("best.gap") >= least_gap)
    shifts = first.select("uri").join(best, "uri", "left").select("uri", F.when(shifted, -F.col("best.day")).alias("shift_dt"))

    part = F.coalesce(F.col("dt") >= F.col("shift_dt"), F.lit(True)).alias("after")
    sums = counts.join(shifts, "uri").groupBy("uri", "shift_dt", part, "cost").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("uri", "after")
    sums = sums.withColumns({"upto": F.sum("n").over(group.orderBy("cost")), "all": F.sum("n").over(group)})
    half = 2 * F.col("upto") >= F.col("all")
    few = 100 * (F.col("all") - F.col("upto")) <= F.col("all")
    found = sums.groupBy("uri", "shift_dt").agg(
        F.sum("n").alias("requests"),
        _least_cost(~F.col("after") & half).alias("median_before"),
        _least_cost(F.col("after") & half).alias("median_after"),
        _least_cost(F.col("after") & few).alias("proposed_timeout"),
    )
    return found.join(thresholds.select("uri", "timeout"), "uri", "left").select(
        "uri", "requests", "shift_dt", "median_before", "median_after", "timeout", "proposed_timeout"
    )
