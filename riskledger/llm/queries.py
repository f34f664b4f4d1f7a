"""The operators applied to whole tables: each function takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm import (
    centroids,
    exact_dedup,
    languages,
    mixing,
    near_dedup,
    packing,
    phrases,
    pseudonyms,
    quality_rules,
    quality_votes,
    repeated_text,
    token_store,
)
from riskledger.llm.tokens import tokenizer_file
from riskledger.session import workspace


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_dedup.near_components(documents(spark, tables_dir), width=3, percent=85, rows=6)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes of each document."""
    return mixing.mix(documents(spark, tables_dir))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents; the largest id of each stays."""
    return exact_dedup.exact_groups(documents(spark, tables_dir), keep="largest")


def pseudonymous_documents(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms linked through a secret key."""
    return pseudonyms.pseudonymise(documents(spark, tables_dir), key)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document, by limits that follow its language and source."""
    return quality_rules.judge(documents(spark, tables_dir))


def held_out() -> F.Column:
    """A fifth of all documents, by their id, whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fitted_votes(spark: SparkSession, tables_dir: str) -> quality_votes.NeighbourVotes:
    """Votes fitted on quality labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return quality_votes.fit_votes(
        documents(spark, tables_dir), labels.select("doc_id", F.col("quality").cast("int").alias("label"))
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by its nearest labelled neighbours."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = quality_votes.score_documents(docs, fitted_votes(spark, tables_dir))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def token_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as a store and list what it holds of each."""
    path = workspace(spark, "token-store")
    token_store.write_store(documents(spark, tables_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def text_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages of 200 bytes and more that occur elsewhere."""
    return repeated_text.remove_repeats(documents(spark, tables_dir)).drop("kept")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return piece_digests(packing.pack(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings of 64 numbers, after ten rounds."""
    return centroids.cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrases.collocations(documents(spark, tables_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of all documents."""
    docs = documents(spark, tables_dir)
    tested = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = languages.identify(docs, languages.fit_languages(docs.where(~tested)))
    return found.select("doc_id", tested.alias("held_out"), "lang_pred", "score")
