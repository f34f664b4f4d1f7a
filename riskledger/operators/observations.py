"""Events to entity observations.

Each kept event yields up to four observations, one per identifier kind it
carries: the device (smid, with its OS), the account (tokenid), the IP and the
phone. All kinds share one long schema, so the state and the reports handle
the four kinds with one plan instead of four copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings

OBSERVATION_COLUMNS = ("dt", "source", "organization", "kind", "entity_id", "ts_ms", "os", "is_black")


def token_flag(source: Column, score: Column, settings: Settings) -> Column:
    """An ae account is flagged when its score reaches the threshold; captcha never flags."""
    hit = (source == F.lit("ae")) & (score >= F.lit(settings.score_threshold))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def ip_flag(source: Column, proxyip: Column, ts_ms: Column, catch_ms: Column,
            settings: Settings) -> Column:
    """An ae IP is flagged while it is a proxy caught less than the TTL before the event.

    A catch time after the event (negative age) qualifies; a missing event or
    catch time does not.
    """
    age = F.try_subtract(ts_ms, catch_ms)
    hit = (source == F.lit("ae")) & (proxyip == F.lit(1)) & (age < F.lit(settings.proxy_ttl_ms))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def phone_flag(source: Column, phone_black: Column) -> Column:
    hit = (source == F.lit("ae")) & (phone_black == F.lit(1))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def entity_observations(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(dt, source, organization, kind, entity_id, ts_ms, os, is_black) per identifier.

    events: kept rows of the feed parser, with columns source, dt, organization,
    ts_ms, tokenid, ip, smid, os, phone, score, proxyip, proxy_catch_ms, phone_black.
    Repeated events give repeated observations; NULL identifiers give none.
    """
    src = F.col("source")
    no_os = F.lit(None).cast("string")

    def obs(kind: str, entity: Column, os: Column, flag: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), entity.alias("entity_id"), os.alias("os"),
            flag.cast("int").alias("is_black"),
        )

    per_kind = F.array(
        obs("smid", F.col("smid"), F.col("os"), F.lit(0)),
        obs("tokenid", F.col("tokenid"), no_os, token_flag(src, F.col("score"), settings)),
        obs("ip", F.col("ip"), no_os,
            ip_flag(src, F.col("proxyip"), F.col("ts_ms"), F.col("proxy_catch_ms"), settings)),
        obs("phone", F.col("phone"), no_os, phone_flag(src, F.col("phone_black"))),
    )
    exploded = events.select("dt", "source", "organization", "ts_ms", F.inline(per_kind))
    return exploded.where(F.col("entity_id").isNotNull()).select(*OBSERVATION_COLUMNS)
