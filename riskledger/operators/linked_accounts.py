"""Groups of a tenant's accounts that share devices or phones, over any number of steps.

Accounts are linked to the devices and phones they were seen with, never to
each other, so a device shared by thousands of accounts adds one link for each
of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings
from riskledger.operators.components import connected_components
from riskledger.session import saved

NODE = ("organization", "kind", "entity_id")


def linked_account_groups(events: DataFrame, min_days: int = 2, settings: Settings = DEFAULT) -> DataFrame:
    """One row for each account, device and phone of every group with two or more accounts.

    events: organization, dt, tokenid, smid, phone, score. An account is linked
    to a device or phone if events of at least min_days different days carry
    both. group_id is the group's smallest account id; accounts counts its
    accounts, flagged_accounts those with an event at the score threshold.
    """
    other = F.array(
        F.struct(F.lit("smid").alias("kind"), F.col("smid").alias("entity_id")),
        F.struct(F.lit("phone").alias("kind"), F.col("phone").alias("entity_id")),
    )
    met = events.where(F.col("tokenid").isNotNull()).select("organization", "dt", "tokenid", F.inline(other))
    met = met.where(F.col("entity_id").isNotNull()).groupBy("organization", "tokenid", "kind", "entity_id")
    links = saved(met.agg(F.count_distinct("dt").alias("days")).where(F.col("days") >= min_days).drop("days"), "met")

    accounts = links.select("organization", F.lit("tokenid").alias("kind"), F.col("tokenid").alias("entity_id"))
    nodes = accounts.union(links.select(*NODE)).distinct()
    nodes = saved(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    account = nodes.where(F.col("kind") == "tokenid").select(
        "organization", F.col("entity_id").alias("tokenid"), F.col("node").alias("a")
    )
    edges = links.join(account, ["organization", "tokenid"]).join(nodes, list(NODE)).select("a", F.col("node").alias("b"))
    members = nodes.join(connected_components(edges), "node", "left").withColumn("group", F.coalesce("component", "node"))

    flagged = events.where(F.col("score") >= settings.score_threshold).select("organization", F.col("tokenid").alias("entity_id"))
    flagged = flagged.distinct().withColumns({"kind": F.lit("tokenid"), "flagged": F.lit(1)})
    is_account = F.col("kind") == "tokenid"
    groups = members.join(flagged, list(NODE), "left").where(is_account).groupBy("group").agg(
        F.min("entity_id").alias("group_id"),
        F.count(F.lit(1)).alias("accounts"),
        F.count("flagged").alias("flagged_accounts"),
    )
    found = members.join(groups.where(F.col("accounts") >= 2), "group")
    return found.select("organization", "group_id", "kind", "entity_id", "accounts", "flagged_accounts")
