"""Erase accounts and phones from all stored tables, and account for every removal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.erasure import without_requested_lines, without_requested_state
from riskledger.sources.tables import FEED_TABLES, STATE_TABLES, read_table, table_path

ERASED_KINDS = ("tokenid", "phone")


class RequestedDataLeft(RuntimeError):
    """A cleaned table still holds a requested identifier."""


def _cleaned(table: DataFrame, name: str, requests: DataFrame) -> DataFrame:
    if name in FEED_TABLES.values():
        return without_requested_lines(table, requests)
    kind = next(kind for kind, stored in STATE_TABLES.items() if stored == name)
    return without_requested_state(table, requests, kind)


def erase(spark: SparkSession, tables_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Write cleaned copies of the feed, account and phone tables to out_dir and count what was removed.

    requests holds kind ("tokenid" or "phone") and entity_id. The delivered
    tables are left as they are; put the copies in their place once this
    returns. Every copy is read back and searched again, and
    RequestedDataLeft is raised if anything is found, so a count is only given
    for tables that are clean. Returns table_name, dt, rows_before, rows_removed.
    """
    names = [*FEED_TABLES.values(), *(STATE_TABLES[kind] for kind in ERASED_KINDS)]
    counts = []
    for name in names:
        table = read_table(spark, tables_dir, name)
        _cleaned(table, name, requests).write.parquet(table_path(out_dir, name))
        left = spark.read.schema(table.schema).parquet(table_path(out_dir, name))
        if left.count() != _cleaned(left, name, requests).count():
            raise RequestedDataLeft(name)
        for rows, sign in ((table, 0), (left, 1)):
            counts.append(rows.groupBy("dt").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "dt", "rows", F.lit(sign).alias("kept")))
    before = F.sum(F.when(F.col("kept") == 0, F.col("rows")).otherwise(0))
    after = F.sum(F.when(F.col("kept") == 1, F.col("rows")).otherwise(0))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", "dt").agg(
        before.alias("rows_before"), (before - after).alias("rows_removed"))
