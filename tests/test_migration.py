"""Differences between two small made-up reports, one of them with a tenant named like the overall row."""

from __future__ import annotations

from riskledger.operators.migration import count_differences
from tests.helpers import rows_of

SCHEMA = "organization string, x_1d long, x_total long, date int"


def test_only_differing_counts_are_listed(spark):
    old = spark.createDataFrame(
        [("all", 1, 1, 1), ("t1", 2, None, 1), ("all", 5, 9, 1), ("gone", 0, 3, 1), ("T1", 1, 1, 1)], SCHEMA)
    new = spark.createDataFrame(
        [("all", 5, 8, 1), ("all", 1, 2, 1), ("t1", 2, 0, 1), ("T1", 1, 1, 1), ("t2", 4, 0, 1)], SCHEMA)
    assert rows_of(count_differences(old, new, "activity")) == {
        ("activity", "all", True, "x_total", 9, 8): 1, ("activity", "all", False, "x_total", 1, 2): 1,
        ("activity", "gone", False, "x_total", 3, 0): 1, ("activity", "t2", False, "x_1d", 0, 4): 1,
    }
    assert count_differences(old, old, "risk").count() == 0
