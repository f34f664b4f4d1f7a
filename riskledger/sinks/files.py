"""Report files, JSON-lines exports and text extracts.

Reports are tiny (one row per tenant), so they are written as a single file
through a one-partition shuffle: the aggregation above it keeps its full
parallelism, unlike a coalesce(1) that would pull the whole final stage into
one task. Every write replaces what is at its path, so re-running a day
replaces its files instead of appending or failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Keep values exactly: Spark's CSV writer trims blanks around values by
# default, which would merge a tenant key "x " into "x".
CSV_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
# Reading back: a quoted value may hold line breaks, and a quoted empty one is
# not NULL (only an unquoted one is, so the NULL text is one no key has).
CSV_READ = CSV_EXACT | {"multiLine": True, "nullValue": "\u0000null", "mode": "FAILFAST"}


def write_report_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """One CSV file, columns in the frame's order, replacing any earlier write."""
    df.repartition(1).write.mode("overwrite").options(**CSV_EXACT).option("header", header).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType,
                    header: bool = False) -> DataFrame:
    """Read a report file back with its declared column types."""
    return spark.read.schema(schema).options(**CSV_READ).option("header", header).csv(path)


def write_lines(df: DataFrame, path: str, column: str = "line", partition_by: list[str] | None = None) -> None:
    """Plain text, one value of `column` per line, replacing any earlier write."""
    writer = df.select(*(partition_by or []), column).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines as they were; only a newline ends one."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_day_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text written with one folder per day (dt=...), as (dt, line); empty when nothing was written."""
    return read_partitioned_lines(spark, path, "dt", "int")


def read_partitioned_lines(spark: SparkSession, path: str, column: str, kind: str) -> DataFrame:
    """Text written with one folder per value of column, as (column, line); may be empty."""
    back = read_lines(spark, path)
    if column not in back.columns:
        return spark.createDataFrame([], f"{column} {kind}, line string")
    return back.select(F.col(column).cast(kind).alias(column), "line")


def json_line(fields: dict[str, object]) -> F.Column:
    """A JSON object text built from named columns; NULL values are left out."""
    return F.to_json(F.struct(*[F.col(c).alias(k) if isinstance(c, str) else c.alias(k)
                                for k, c in fields.items()]))
