"""Erasure of accounts and phones against a plain search with Python's JSON reader."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from riskledger import jobs
from riskledger.operators.erasure import without_requested_lines
from riskledger.sources.tables import FEED_TABLES, read_table

REQUESTS = "kind string, entity_id string"


def _values(node) -> set[str]:
    if isinstance(node, dict):
        return set().union(*map(_values, node.values()))
    if isinstance(node, list):
        return set().union(*map(_values, node))
    return {node} if isinstance(node, str) else set()


def _stays(line: str | None, requested: set[str]) -> bool:
    if line is None or not line.strip():
        return True
    try:
        found = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return False
    return isinstance(found, dict) and not _values(found) & requested


def test_lines_that_name_an_identifier_anywhere_go(spark):
    """The lines and numbers are made up for the test."""
    gone = [
        '{"data":{"tokenId":"13800"}}', '{"a":[1,{"b":[[13800]]}]}', '{"a":"\\u00313800"}', '{"a" : "x\\"y" , "b":13800}',
        "no object", "[13800]", '{"a":1} {"b":2}', '{"q":"' + '\\n' * 50_000 + '","p":"13800"}',
    ]
    stay = [
        '{"13800":1}', '{"13800" :"1"}', '{"a":"13800 "}', '{"a":138001,"b":-13800}', '{"a":"say \\"13800\\" twice"}',
        '{"a":"{\\"b\\":13800}"}', '{"a":13800.0}', "{}", "", "  ", None, '{"q":"' + "x" * 500_000 + '"}',
    ]
    assert [_stays(line, {"13800"}) for line in gone + stay] == [False] * len(gone) + [True] * len(stay)
    rows = [(k, line, "x") for k, line in enumerate(gone + stay + stay)]
    lines = spark.createDataFrame(rows, "id int, line string, digest string")
    requests = spark.createDataFrame([("phone", "13800"), ("phone", "13800"), ("tokenid", None)], REQUESTS)
    kept = without_requested_lines(lines, requests)
    assert kept.columns == lines.columns
    assert sorted(row["id"] for row in kept.collect()) == list(range(len(gone), len(rows)))
    assert without_requested_lines(lines.limit(0), requests).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_counts_equal_plain_search_and_a_second_run_removes_nothing(spark, data_root, scratch_dir, tables):
    folder = os.path.join(data_root, tables)
    state = jobs.stored_state(spark, folder).where(F.col("kind").isin("tokenid", "phone"))
    requests = state.where(F.xxhash64("entity_id") % 5 == 0).select("kind", "entity_id").distinct()
    asked = [tuple(row) for row in requests.collect()]
    expected = {}
    for name in FEED_TABLES.values():
        for row in read_table(spark, folder, name).select("dt", "line").collect():
            before, removed = expected.get((name, row["dt"]), (0, 0))
            expected[name, row["dt"]] = before + 1, removed + (not _stays(row["line"], {i for _, i in asked}))
    for kind, name in (("tokenid", "token_state"), ("phone", "phone_state")):
        for row in read_table(spark, folder, name).select("dt", kind).collect():
            before, removed = expected.get((name, row["dt"]), (0, 0))
            expected[name, row["dt"]] = before + 1, removed + ((kind, row[kind]) in asked)

    fixed = spark.createDataFrame(asked, REQUESTS)
    found = jobs.erase_entities(spark, folder, fixed, f"{scratch_dir}/clean").collect()
    assert {(r["table_name"], r["dt"]): (r["rows_before"], r["rows_removed"]) for r in found} == expected
    assert sum(r["rows_removed"] for r in found) > 0
    again = jobs.erase_entities(spark, f"{scratch_dir}/clean", fixed, f"{scratch_dir}/again")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0
