"""Helpers for building small table sets and comparing results."""

from __future__ import annotations

import collections
import json
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ae_lines", "captcha_lines", "fp_lines", "access_log", "uri_timeouts",
    "device_state", "token_state", "ip_state", "phone_state",
)

EMPTY_SCHEMAS = {
    "ae_lines": "dt int, file_name string, line string",
    "captcha_lines": "dt int, file_name string, line string",
    "fp_lines": "dt int, file_name string, line string",
    "access_log": "dt int, line string",
    "uri_timeouts": "uri string, timeout double",
    "device_state": "organization string, smid string, smid_os string, i_smid_last_active_time string, dt int",
    "token_state": "organization string, tokenid string, i_tokenid_last_active_time string, is_black int, dt int",
    "ip_state": "organization string, ip string, i_ip_last_active_time string, is_black int, dt int",
    "phone_state": "organization string, phone string, i_phone_last_active_time string, is_black int, dt int",
}


def write_tables(spark: SparkSession, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write a table set (missing tables empty) as one Parquet dataset per table."""
    for name in TABLES:
        df = spark.createDataFrame(rows.get(name, []), EMPTY_SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def feed_line(dt: int, feed: str, doc: dict | str) -> tuple:
    line = doc if isinstance(doc, str) else json.dumps(doc)
    return (dt, f"{feed}-000-00000.jsonl", line)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def rows_of(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def by_org(df: DataFrame) -> dict[str, dict]:
    """Report rows keyed by organization (tenants named like the overall label excluded)."""
    return {r["organization"]: r.asDict() for r in df.collect()}
