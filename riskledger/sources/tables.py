"""Loading the input tables and choosing days.

Every table is one Parquet dataset named after the table inside a folder, as
the daily exports deliver them. Day selections become `dt` predicates, which
Parquet row-group statistics (or directory pruning, for partitioned layouts)
turn into skipped reads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = {"ae": "ae_lines", "captcha": "captcha_lines", "fp": "fp_lines"}
STATE_TABLES = {
    "smid": "device_state",
    "tokenid": "token_state",
    "ip": "ip_state",
    "phone": "phone_state",
}


def kind_column(kind: str) -> str:
    """Identifier column of a stored snapshot table of that kind."""
    return kind


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


Days = int | Iterable[int] | None


def select_days(df: DataFrame, days: Days, column: str = "dt") -> DataFrame:
    """Keep rows whose day column is in days (an int, an iterable, or None for all)."""
    if days is None:
        return df
    if isinstance(days, int):
        return df.where(F.col(column) == F.lit(days))
    wanted = sorted(set(int(d) for d in days))
    return df.where(F.col(column).isin(wanted))


def to_date(day: int) -> _dt.date:
    return _dt.datetime.strptime(str(day), "%Y%m%d").date()


def to_day(date: _dt.date) -> int:
    return int(date.strftime("%Y%m%d"))


def shift_day(day: int, days: int) -> int:
    return to_day(to_date(day) + _dt.timedelta(days=days))


def day_range(first: int, last: int) -> list[int]:
    """Every calendar day from first to last, inclusive, as yyyyMMdd integers."""
    start, end = to_date(first), to_date(last)
    if end < start:
        raise ValueError(f"empty day range {first}..{last}")
    return [to_day(start + _dt.timedelta(days=i)) for i in range((end - start).days + 1)]
