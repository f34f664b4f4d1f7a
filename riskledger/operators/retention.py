"""Retention: how many of the identifiers first seen on a day come back later.

Observations shrink to one row per identifier and day before anything else,
so an identifier's days are a short list, however busy it is. From there on
only counts per tenant and pair of days move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.functions.columns import date_to_yyyymmdd, yyyymmdd_to_date

RETAINED_KINDS = ("smid", "tokenid")


def _cohort_counts(seen: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Identifiers, unique by key, that are not stored: number active on each day after their first."""
    days = seen.groupBy(*key).agg(F.collect_set("day").alias("days"))
    new = days.join(stored.select(*key).distinct(), key, "left_anti")
    active = new.select(*key, F.array_min("days").alias("cohort"), F.explode("days").alias("day"))
    group = [c for c in key if c != "entity_id"]
    return active.groupBy(*group, "cohort", F.datediff("day", "cohort").alias("after")).agg(F.count("*").alias("n"))


def retention_report(observations: DataFrame, state: DataFrame, last_day: int,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Size of each day's cohort of new devices and accounts, and how many are active on each later day.

    observations: as from entity_observations; an identifier is active on the
    days its events arrived. Identifiers in state are not new and are left out.
    Every number of days from 0 to last_day has a row, also where nobody came
    back. Overall rows take an identifier as one across tenants: it is new only
    if no tenant's state has it.
    """
    wanted = F.col("kind").isin(*RETAINED_KINDS)
    seen = observations.where(wanted).select("organization", "kind", "entity_id", "dt").distinct()
    seen = seen.withColumn("day", yyyymmdd_to_date(F.col("dt")))
    stored = state.where(wanted)
    overall = _cohort_counts(seen, stored, ["kind", "entity_id"])
    counts = _cohort_counts(seen, stored, ["organization", "kind", "entity_id"]).withColumn("overall", F.lit(False))
    counts = counts.unionByName(
        overall.select(F.lit(settings.overall_label).alias("organization"), "*", F.lit(True).alias("overall"))
    )
    cohorts = counts.groupBy("overall", "organization", "kind", "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("after", "n"))).alias("active")
    )
    latest = yyyymmdd_to_date(F.lit(last_day))
    return cohorts.select(
        "*", F.explode(F.sequence(F.lit(0), F.datediff(latest, "cohort"))).alias("days_after")
    ).select(
        "organization", "kind",
        date_to_yyyymmdd(F.col("cohort")).alias("cohort_dt"),
        "days_after",
        F.col("active")[F.lit(0)].alias("cohort_size"),
        F.coalesce(F.try_element_at("active", F.col("days_after")), F.lit(0)).cast("bigint").alias("active"),
    )
