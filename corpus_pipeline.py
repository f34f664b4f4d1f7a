"""Turn a table of documents into packed training sequences.

STAGES names the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame; run() writes every result as Parquet to the shared
checkpoint folder and hands the copy to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import exact_dedup, mixing, near_dedup, packing, quality_votes
from riskledger.llm.queries import documents, fitted_votes
from riskledger.llm.tokens import tokenizer_file
from riskledger.session import saved

LEAST_SCORE = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly of low quality."""
    scored = quality_votes.score_documents(docs, fitted_votes(spark, tables_dir))
    return scored.where(F.col("score") >= LEAST_SCORE).select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return exact_dedup.keep_one(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all rows without an id or with the same one."""
    kept = near_dedup.near_components(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents to its share of the mix, repeated or sampled."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
