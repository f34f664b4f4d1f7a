"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of all words by its weight, up to most_repeats times
its own size; what a full source leaves goes to the others by weight. A
source first gives all its documents as often as they fit whole. The rest of
its target comes from a sample: a document's key is an exponential draw
divided by its quality weight, and the smallest keys are taken until the
words are used up. The last document taken may be cut.

Nothing is sorted as a whole. Keys are dealt into buckets of a few thousand
documents, sums of buckets lead to the one bucket where a source's target
ends, and only that bucket is sorted. The plan is one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.session import saved
from riskledger.llm.words import word_count

BUCKET_ROWS = 4096


def quality_weight(text: Column) -> Column:
    """1 for plain prose, falling towards 0.1 as symbols take a larger part of the text."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.1), 1 / (1 + 10 * symbols)), F.lit(1.0))


def sampling_key(text: Column, seed: int) -> Column:
    """Exponential draw over the quality weight; the same for the same row and seed."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", text), F.lit(1 << 52)) + 1) / F.lit(float(1 << 52))
    return -F.log(draw) / quality_weight(text)


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """sizes (source, source_size, rows) with each source's target in words.

    Sources in code-point order, null last, take the weights in turn.
    Handles one row per source, so its windows stay small.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * most_repeats)
        .withColumn("level", left / weight_left)
    )
    # Sources fill up in the order of cap / weight; the first that does not sets the level of all after it.
    open_level = F.max(F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level"))).over(everything)
    target = F.least(F.col("cap").cast("double"), F.coalesce(open_level * F.col("weight"), F.col("cap").cast("double")))
    return level.select("source", "source_size", "rows", target.alias("target"))


def _bucket() -> Column:
    """Bucket of a row by its key: about BUCKET_ROWS rows of a source each, in key order."""
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS)
    return F.floor((1 - F.exp(-F.col("key"))) * buckets)


def sized_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, source, size in words and sampling key of each row."""
    text = F.col("text")
    return docs.select("doc_id", "source", word_count(text).alias("size"), sampling_key(text, seed).alias("key"))


def mixing_plan(sized: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """One row per source: its target, whole repeats, and the key where its sample ends.

    A document takes repeats * size words, size more with a key below
    last_key, and last_words more at last_key itself.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    repeats = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    targets = source_targets(sizes, weights, most_repeats).withColumn("repeats", repeats)
    targets = saved(
        targets.withColumn("rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")),
        "mixing-targets",
    )
    open_rows = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where(
        F.col("rest") > 0
    )
    dealt = open_rows.select("source", "rest", "doc_id", "size", "key", _bucket().alias("bucket"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        dealt.groupBy("source", "rest", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("end"), "before")
    )
    inside = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        dealt.join(ends, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("end")))
        .withColumn("taken", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .where((F.col("taken") < F.col("rest")) & (F.col("taken") + F.col("size") >= F.col("rest")))
        .select(F.col("source").alias("of"), F.col("key").alias("last_key"), (F.col("rest") - F.col("taken")).alias("last_words"))
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rest", "rows")
    return saved(plan, "mixing-plan")


def words_taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """sized with the columns of its source's plan and taken, the words the mix takes of each row."""
    sample = (
        F.when(F.col("key") < F.col("last_key"), F.col("size"))
        .when(F.col("key") == F.col("last_key"), F.least("size", "last_words"))
        .otherwise(F.lit(0))
    )
    plan = plan.withColumnRenamed("source", "plan_source")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "taken", F.col("repeats") * F.col("size") + sample
    )


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 1) -> DataFrame:
    """How many words the mix takes of each row of docs (doc_id, text, source).

    Returns doc_id, size, source_size, target, taken. Null and empty texts
    have size 0 and are never taken; a null source is a source of its own,
    last in order. Repeated rows count as often as they come, and share a key.
    """
    sized = saved(sized_documents(docs, seed), "mixing-sizes")
    return words_taken(sized, mixing_plan(sized, weights, most_repeats)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 1
) -> DataFrame:
    """The mix itself: the rows of docs as often as they are taken, the last one of a source cut to its first words."""
    columns = [F.col(f"doc.`{c}`") for c in docs.columns]
    text = F.col("text")
    sized = saved(sized_documents(docs, seed), "mixing-sizes")
    plan = mixing_plan(sized, weights, most_repeats)
    rows = docs.select(
        F.struct("*").alias("doc"), "source", word_count(text).alias("size"), sampling_key(text, seed).alias("key")
    )
    taken = words_taken(rows, plan).where(F.col("taken") > 0)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    copy = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    # A cut falls after a word, before the white space that follows it.
    parts = F.split(F.col("doc.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.when(words < F.col("size"), F.array_join(F.slice(parts, F.lit(1), words.cast("int")), ""))
    text = F.coalesce(cut, F.col("doc.text")).alias("text")
    shortened = {"text": text, "n_chars": F.length(text).cast("long").alias("n_chars")}
    return copy.select(*[shortened.get(c, column.alias(c)) for c, column in zip(docs.columns, columns)])
