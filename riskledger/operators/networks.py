"""The smallest IP networks that hold a notable share of all flagged addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import saved

_NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A({_NUMBER}\.){{3}}{_NUMBER}\z"
NETWORK_SCHEMA = "network string, own_flagged long, flagged_ips long, known_ips long"


def _name(start: int, length: int) -> str:
    return ".".join(str(start >> shift & 255) for shift in (24, 16, 8, 0)) + f"/{length}"


def flagged_networks(state: DataFrame, one_in: int = 50) -> DataFrame:
    """Networks with at least two and at least a one_in-th of all flagged addresses that no narrower one reports.

    state: rows of an entity state; only dotted IPv4 addresses count, each once
    however many tenants saw it. own_flagged: flagged addresses outside
    narrower reported networks; flagged_ips and known_ips: all in the network.

    A network can only be reported if it holds a one_in-th of the flagged
    addresses, so at most one_in networks of each of the 32 lengths leave the
    count, and those few are compared on the driver.
    """
    ips = state.where((F.col("kind") == "ip") & F.col("entity_id").rlike(IPV4))
    part = F.split("entity_id", r"\.")
    number = sum((F.get(part, F.lit(k)).cast("long") * (1 << 8 * (3 - k)) for k in range(4)), F.lit(0))
    known = saved(ips.groupBy(number.alias("address")).agg(F.max("is_black").alias("flagged")), "addresses")
    flagged = known.where(F.col("flagged") == 1)
    total = flagged.count()

    lengths = F.explode(F.sequence(F.lit(0), F.lit(31))).alias("length")
    start = F.col("address") - F.col("address") % F.call_function("shiftleft", F.lit(1).cast("long"), 32 - F.col("length"))
    held = flagged.select("address", lengths).groupBy("length", start.alias("start")).count()
    large = held.where((F.col("count") >= 2) & (F.col("count") * one_in >= total)).collect()

    reported: list[tuple[int, int, int, int]] = []
    for row in sorted(large, key=lambda row: (-row["length"], row["start"])):
        first, last = row["start"], row["start"] + (1 << 32 - row["length"]) - 1
        own = row["count"] - sum(n for a, _, n, _ in reported if first <= a <= last)  # n: outside narrower ones
        if own >= 2 and own * one_in >= total:
            reported.append((first, row["length"], own, row["count"]))
    if not reported:
        return state.sparkSession.createDataFrame([], NETWORK_SCHEMA)
    address = F.col("address")
    inside = [F.count_if(address.between(a, a + (1 << 32 - length) - 1)) for a, length, _, _ in reported]
    counts = known.agg(*[c.alias(f"n{k}") for k, c in enumerate(inside)]).first()
    rows = [(_name(a, length), own, n, counts[k]) for k, (a, length, own, n) in enumerate(reported)]
    return state.sparkSession.createDataFrame(rows, NETWORK_SCHEMA)
