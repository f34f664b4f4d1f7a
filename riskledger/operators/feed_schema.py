"""Which JSON keys each feed carries on each day, with their types and what changed since the day before.

Keys are not known in advance and may lie at any depth, which column
expressions can't follow, so a small function walks each parsed line and
tasks send on only counts for each key and type.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.session import saved

COUNTS = "source string, dt int, path string, type string, lines long"
HELD_KEYS = 200_000
_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array"}


def _not_json(constant: str) -> None:
    raise ValueError(constant)


def key_types(line: str) -> Iterator[tuple[str, str]]:
    """JSON Pointer and type of every key of a line, the line itself first; nothing if it is no JSON object."""
    try:
        top = json.loads(line, parse_constant=_not_json, parse_int=float)
    except (ValueError, RecursionError):
        return
    left = [("", top)] if isinstance(top, dict) else []
    while left:
        path, value = left.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, dict):
            for key, inner in value.items():
                if inner is not None:
                    left.append((f"{path}/{key.replace('~', '~0').replace('/', '~1')}", inner))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flushed() -> pa.RecordBatch:
        sources, days, paths, types = zip(*seen)
        # A key may hold half of a surrogate pair, which no text column can.
        paths = [path.encode("utf-8", "replace").decode() for path in paths]
        columns = [pa.array(sources), pa.array(days, pa.int32()), pa.array(paths), pa.array(types), pa.array(list(seen.values()))]
        seen.clear()
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in COUNTS.split(", ")])

    for batch in batches:
        for source, dt, line in zip(*[column.to_pylist() for column in batch.columns]):
            seen.update((source, dt, path, kind) for path, kind in key_types(line))
        if len(seen) > HELD_KEYS:
            yield flushed()
    if seen:
        yield flushed()


def feed_schema_history(lines: DataFrame) -> DataFrame:
    """lines (source, dt, line) -> one row for each feed, day and key present on that day or the feed's day before.

    types and prev_types: the types of both days in alphabetical order, NULL
    where the key is absent; a key whose value is null counts as absent. change
    is first, appeared, vanished, retyped or same. Lines that are no JSON
    object are ignored, and a day with none but those is skipped.
    """
    counts = lines.select("source", "dt", "line").mapInArrow(_counted, COUNTS)
    keys = counts.groupBy("source", "dt", "path").agg(
        F.concat_ws(",", F.sort_array(F.collect_set("type"))).alias("types"), F.sum("lines").alias("lines")
    )
    keys = saved(keys, "feed-keys")
    order = Window.partitionBy("source").orderBy("dt")  # one row for each day of a feed
    days = keys.where(F.col("path") == "").select(
        "source", "dt", F.lag("dt").over(order).alias("before"), F.lead("dt").over(order).alias("next")
    )
    keys = keys.where(F.col("path") != "").join(F.broadcast(days), ["source", "dt"])
    now = keys.select("source", "dt", "path", "types", "lines")
    previous = keys.where(F.col("next").isNotNull()).select("source", F.col("next").alias("dt"), "path", F.col("types").alias("prev_types"))
    rows = now.join(previous, ["source", "dt", "path"], "full").join(F.broadcast(days.select("source", "dt", "before")), ["source", "dt"])
    change = (
        F.when(F.col("before").isNull(), "first")
        .when(F.col("prev_types").isNull(), "appeared")
        .when(F.col("types").isNull(), "vanished")
        .when(F.col("types") != F.col("prev_types"), "retyped")
        .otherwise("same")
    )
    return rows.select(
        "source", "dt", "path", "types", "prev_types", F.coalesce("lines", F.lit(0)).alias("lines"), change.alias("change")
    )
