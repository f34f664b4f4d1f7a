"""Compare the counts of two reports, such as those of an older job and of this library."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.config import DEFAULT, Settings


def _counts(report: DataFrame, metrics: list[str], name: str, settings: Settings) -> DataFrame:
    """One row per report row and count column; an empty count is 0.

    A tenant may be named like the overall row. No tenant has a count above
    the overall one, so the row with the larger sum is the overall row.
    """
    total = sum((F.coalesce(m, F.lit(0)) for m in metrics), F.lit(0))
    largest_first = Window.partitionBy("organization").orderBy(total.desc())
    first = F.row_number().over(largest_first) == 1
    overall = F.coalesce((F.col("organization") == settings.overall_label) & first, F.lit(False))
    rows = report.withColumn("overall", overall).unpivot(["organization", "overall"], metrics, "metric", name)
    return rows.withColumn(name, F.coalesce(name, F.lit(0)))


def count_differences(legacy: DataFrame, new: DataFrame, report: str, settings: Settings = DEFAULT) -> DataFrame:
    """Counts that differ: (report, organization, overall, metric, legacy_cnt, new_cnt).

    Both reports have the same columns. A row that one of them lacks counts as 0.
    """
    metrics = [c for c, kind in new.dtypes if kind == "bigint"]
    old = _counts(legacy, metrics, "legacy_cnt", settings).alias("old")
    now = _counts(new, metrics, "new_cnt", settings).alias("now")
    key = ["organization", "overall", "metric"]
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}")) for c in key]
    return old.join(now, same, "full").select(
        F.lit(report).alias("report"),
        *[F.coalesce(f"old.{c}", f"now.{c}").alias(c) for c in key],
        F.coalesce("legacy_cnt", F.lit(0)).cast("bigint").alias("legacy_cnt"),
        F.coalesce("new_cnt", F.lit(0)).cast("bigint").alias("new_cnt"),
    ).where("legacy_cnt != new_cnt")
