"""Token ids of a corpus as binary shards with Elias-Fano document boundaries.

A store is a Parquet folder, so it lives in any file system Spark can reach.
Each row is a shard: the ids of consecutive documents end to end, as
little-endian unsigned 32-bit integers, and the documents' ends in that array
as an Elias-Fano code. Shards follow one another in ascending doc_id order by
(part, shard). A shard closes once it holds shard_tokens ids, and a document
is never cut, so a task holds one shard and one batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.llm.elias_fano import EliasFano
from riskledger.llm.tokens import BATCH, end_bytes, worker_tokenizer

SHARD = (
    "part int, shard int, part_start long, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
    "ids binary, low_bits int, low binary, high binary, samples binary"
)


def write_store(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = 1 << 20
) -> None:
    """Encode docs (doc_id, text) and write them as a store at path.

    tokenizer is the content of a tokenizer file. end_id is added to every
    document; a null text has only that. Null ids come first, repeated ids
    stay next to each other, other columns are ignored, no rows give an empty
    store.
    """
    end = end_bytes(end_id)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = worker_tokenizer(tokenizer), TaskContext.get().partitionId()
        done, number = 0, 0
        doc_ids: list = []
        texts: list[bytes] = []
        size = 0

        def close() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(t) // 4 for t in texts]))
            known = [d for d in doc_ids if d is not None]
            row = [part, number, done, size, min(known, default=None), max(known, default=None), doc_ids]
            row += [b"".join(texts), ends.low_bits, ends.low, ends.high, ends.samples]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                encoded = encoder.encode([t or "" for t in rows.column(1).to_pylist()])
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        yield close()
                        done, number, doc_ids, texts, size = done + size, number + 1, [], [], 0
        encoder.rest()
        if texts:
            yield close()

    names = [field.split()[0] for field in SHARD.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    types += [pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD).write.parquet(path)


def _ends(shard: dict) -> EliasFano:
    return EliasFano(*[shard[k] for k in ("count", "low_bits", "low", "high", "samples")])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), n_tokens, ids.

    ids is binary: little-endian unsigned 32-bit integers, the end id last.
    """
    store = spark.read.parquet(path)
    # One row for each task that wrote the store, so this stays small enough for one window and a broadcast.
    parts = store.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("store_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                ends = _ends(shard | {"count": len(shard["doc_ids"])}).decode()
                begins, ids = np.concatenate([[0], ends[:-1]]), memoryview(shard["ids"])
                for at in range(0, len(ends), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(shard["doc_ids"][some], pa.int64()),
                            pa.array(begins[some] + shard["start"]),
                            pa.array((ends - begins)[some]),
                            pa.array([bytes(ids[4 * a : 4 * b]) for a, b in zip(begins[some], ends[some])], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return (
        store.join(F.broadcast(starts), "part")
        .select(
            (F.col("store_start") + F.col("part_start")).alias("start"),
            "doc_ids", "ids", "low_bits", "low", "high", "samples",
        )
        .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    )


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Ids of one document: reads only shards whose id range holds it, and selects its two boundaries."""
    rows = spark.read.parquet(path).where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id")))
    for shard in rows.where(F.array_contains("doc_ids", F.lit(doc_id))).limit(1).toLocalIterator():
        index = shard["doc_ids"].index(doc_id)
        ends = _ends(shard.asDict() | {"count": len(shard["doc_ids"])})
        begin = ends.select(index - 1) if index else 0
        return np.frombuffer(shard["ids"], dtype="<u4")[begin : ends.select(index)].tolist()
    return None
