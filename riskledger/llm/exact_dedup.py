"""Exact duplicates: texts that are equal after lower-casing A to Z.

Groups form on a 128-bit content hash together with the text itself, so two
texts that share a hash are told apart by their bytes. Copies collapse inside
each map task before anything is shuffled, whatever the size of a group.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalised(text: Column) -> Column:
    """The text with A to Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_groups(
    docs: DataFrame,
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """For each row of docs: its group of equal texts and the id that stays.

    docs needs doc_id and text; other columns are ignored. keep is "smallest"
    or "largest". Returns doc_id, keep_id, group_size, kept, text_sha256.
    A null id stays only where its group has no other (keep_id is null then,
    kept true). Rows that repeat one id with one text share its decision;
    without rows the result is empty.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    groups = (
        rows.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = rows.select(
        "doc_id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")
    )
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def keep_one(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """docs with one row left of each group of equal texts, all columns unchanged.

    Of rows that repeat the same id and text one stays, too.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    body = normalised(F.col("text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = docs.groupBy(F.md5(body).alias("hash"), body.alias("body")).agg(
        pick(row, F.struct("doc_id", "text")).alias("row")
    )
    return kept.select("row.*")
