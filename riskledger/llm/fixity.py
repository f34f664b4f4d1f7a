"""Write web pages as WARC files and audit replicas of such files with Merkle trees.

Each record of a file is a leaf: its byte range and the digest of its bytes.
FANOUT neighbouring nodes hash into one above them, up to a root for each
file. Two replicas compare their roots first, and only branches that differ
are followed down, to the byte ranges that do not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.session import saved

FANOUT = 16
HEAD = "WARC/1.0\r\n"
GAP = "\r\n\r\n"


def warc_record(url: Column, body: Column, record_id: Column, date: str) -> Column:
    """One response record; a null address or body counts as empty."""
    body, url = F.coalesce(body, F.lit("")), F.coalesce(url, F.lit(""))
    digest = F.md5(F.concat_ws("\n", record_id.cast("string"), url))
    uuid = F.regexp_replace(digest, r"^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return F.concat(
        F.lit(f"{HEAD}WARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(GAP), body, F.lit(GAP),
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Write a single column of records as gzip-compressed WARC files, one for each task."""
    value = F.col(f"`{records.columns[0]}`")
    without_last_break = F.expr("substring(value, 1, length(value) - 2)")
    lines = records.select(value.alias("value")).select(without_last_break.alias("value"))
    lines.write.text(path, compression="gzip", lineSep="\r\n")


def read_warc(spark: SparkSession, path: str, name: str = r"([^/]+)$") -> DataFrame:
    """Byte ranges of all WARC files at path: file, index, offset, length, digest, target.

    name is a pattern whose first group names a file the same in every
    replica. Ranges start at record heads and cover each file without a gap.
    """
    rows = spark.read.text(path, lineSep=GAP + HEAD).select(
        F.regexp_extract(F.col("_metadata.file_path"), name, 1).alias("file"),
        F.monotonically_increasing_id().alias("order"),
        F.octet_length("value").cast("long").alias("size"),
        F.sha2("value", 256).alias("digest"),
        F.regexp_extract("value", r"WARC-Target-URI: ([^\r\n]*)", 1).alias("target"),
    )
    in_file = Window.partitionBy("file").orderBy("order")
    before = F.coalesce(F.sum("size").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = F.row_number().over(in_file) - 1
    # A separator is the end of one range and the head of the next; the last range has its end already.
    followed = F.lead("order").over(in_file).isNotNull()
    return rows.select(
        "file",
        index.cast("long").alias("index"),
        (before + index * len(GAP + HEAD) - F.when(index > 0, len(HEAD)).otherwise(0)).alias("offset"),
        (F.col("size") + F.when(followed, len(GAP)).otherwise(0) + F.when(index > 0, len(HEAD)).otherwise(0)).alias("length"),
        "digest",
        "target",
    )


def _above(nodes: DataFrame) -> DataFrame:
    """The level over nodes (file, index, offset, digest): FANOUT neighbours in one, by digest and start."""
    child = F.struct("index", F.col("offset").cast("string").alias("offset"), "digest")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(child)), lambda c: F.concat_ws(":", c["offset"], c["digest"])), "/")
    return nodes.groupBy("file", F.floor(F.col("index") / FANOUT).alias("index")).agg(
        F.min("offset").alias("offset"), F.sha2(joined, 256).alias("digest")
    )


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Places (file, index) whose node is not the same on both sides."""
    right = right.select("file", "index", F.col("digest").alias("other"), F.col("offset").alias("other_offset"))
    same = F.col("digest").eqNullSafe(F.col("other")) & F.col("offset").eqNullSafe(F.col("other_offset"))
    return left.join(right, ["file", "index"], "full").where(~same).select("file", "index")


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Byte ranges where two replicas, as read by read_warc, do not match.

    Returns file, index, offset, length, target and state: changed, missing
    (only on the left) or extra (only on the right). A lost or added record
    moves all bytes after it in its file, and these ranges are listed, too.
    Equal or empty replicas give no rows.
    """
    levels = [tuple(saved(side, "fixity-leaves") for side in (left, right))]
    last = max(side.agg(F.max("index")).first()[0] or 0 for side in levels[0])
    while last > 0:
        levels.append(tuple(_above(side) for side in levels[-1]))
        last //= FANOUT
    branches = _differing(*levels[-1])
    for sides in levels[-2::-1]:
        parent = F.floor(F.col("index") / FANOUT)
        followed = branches.withColumnRenamed("index", "parent")
        below = [side.withColumn("parent", parent).join(followed, ["file", "parent"]).drop("parent") for side in sides]
        branches = _differing(*below)
    left, right = levels[0]
    described = branches.join(left, ["file", "index"], "left").join(
        right.select("file", "index", *[F.col(c).alias(f"right_{c}") for c in ("offset", "length", "target")]),
        ["file", "index"], "left",
    )
    state = F.when(F.col("offset").isNull(), "extra").when(F.col("right_offset").isNull(), "missing").otherwise("changed")
    either = [F.coalesce(c, f"right_{c}").alias(c) for c in ("offset", "length", "target")]
    return described.select("file", "index", *either, state.alias("state"))
