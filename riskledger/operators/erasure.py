"""Find every stored row that names an account or phone whose erasure was requested.

A feed line names an identifier if any string or number in its JSON object
reads exactly like it, however deep and under whatever key, so fields that
no report uses are searched as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.sources.feeds import reject_reason

# A string, with the colon after it if it is a key, or a number. No part is tried twice, so long lines are safe.
_JSON_VALUES = r'"(?:[^"\\]++|\\.)*+"(?:\s*+:)?+|-?+[0-9][0-9.eE+-]*+'


def json_values(line: Column) -> Column:
    """All different strings and numbers of a JSON object as texts, keys left out."""
    written = F.regexp_extract_all(line, F.lit(_JSON_VALUES), F.lit(0))
    values = F.filter(written, lambda v: ~v.endswith(":"))
    quoted = F.transform(values, lambda v: F.when(v.startswith('"'), v).otherwise(F.concat(F.lit('"'), v, F.lit('"'))))
    # Reading them as one JSON array resolves escaped characters.
    return F.array_distinct(F.from_json(F.concat(F.lit("["), F.array_join(quoted, ","), F.lit("]")), "array<string>"))


def _digest(line: Column) -> Column:
    return F.sha2(line, 256)


def lines_to_erase(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Digests (digest) of the lines that name a requested identifier or can't be searched.

    requests holds kind and entity_id; a line is removed for an identifier of
    any kind. A line that is no JSON object can't be searched, so it goes, too;
    blank and null lines stay. Equal lines share one digest.
    """
    line = F.col("line")
    tagged = lines.select(line, F.coalesce(reject_reason(line), F.lit("searched")).alias("reason")).where(line.isNotNull())
    unreadable = tagged.where(F.col("reason") == "malformed").select(_digest(line).alias("digest"))
    named = (
        tagged.where(F.col("reason") == "searched")
        .select(_digest(line).alias("digest"), F.explode(json_values(line)).alias("entity_id"))
        .join(requests.select("entity_id").distinct(), "entity_id", "left_semi")
        .select("digest")
    )
    return named.unionByName(unreadable).distinct()


def without_requested_lines(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of a feed table that stay, with all their columns; repeated rows stay repeated."""
    found = lines_to_erase(lines, requests)
    return lines.join(found, _digest(lines["line"]) == found["digest"], "left_anti")


def without_requested_state(state: DataFrame, requests: DataFrame, kind: str) -> DataFrame:
    """The rows of a stored snapshot table whose identifier, in the column named kind, was not requested."""
    ids = requests.where(F.col("kind") == kind).select(F.col("entity_id").alias("requested")).distinct()
    return state.join(ids, state[kind] == ids["requested"], "left_anti")
