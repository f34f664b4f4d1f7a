"""Score documents by the votes of their nearest labelled neighbours.

A text becomes counts of its letter groups, which tell its words apart, of
short character patterns, where letters, capitals, digits and symbols differ
but not the letters themselves, and of words and lines that repeat. Latent semantic analysis of a bounded labelled sample
turns the counts into short vectors. The sample's vectors go to every task,
where blocks of documents meet all of them in one exact cosine product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERNS, GROUPS = 1022, 1024
FEATURES = PATTERNS + GROUPS + 2

# Classes of bytes: a symbol is its own class, other characters share one by kind.
_CLASSES = np.arange(256, dtype=np.int64)
_CLASSES[ord("a") : ord("z") + 1] = _CLASSES[128:] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _repeats(text: bytes) -> tuple[int, int]:
    """Words equal to the one before, and words in lines that came before."""
    words = text.split()
    stuttered = sum(map(bytes.__eq__, words, words[1:]))
    seen: set[bytes] = set()
    again = 0
    for line in text.split(b"\n"):
        if line in seen:
            again += len(line.split())
        seen.add(line)
    return stuttered, again


def _hashed_groups(c: np.ndarray, size: int) -> np.ndarray:
    """Counts of all groups of three, dealt over size places."""
    return np.bincount(((c[:-2] * 65_537 + c[1:-1] * 257 + c[2:]) * 40_503 >> 7) % size, minlength=size)


def count_features(texts: list[bytes]) -> np.ndarray:
    """One row of dampened relative counts for each text, FEATURES wide."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(out, texts):
        if len(text) >= 3:
            letters = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.int64)
            row[:PATTERNS] = _hashed_groups(_CLASSES[np.frombuffer(text, dtype=np.uint8)], PATTERNS)
            row[PATTERNS:-2] = _hashed_groups(letters, GROUPS) / 4  # or the language would count more than the quality
            row[-2:] = _repeats(text)
            row[-2:] *= 4
            np.sqrt(row / len(text), out=row)
    return out


@dataclass(frozen=True)
class NeighbourVotes:
    """A fitted voter: the projection and the labelled vectors, both of a fixed greatest size."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity."""
        cosines = self.embed(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-3) ** self.sharpness
        shares = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.where(counts.any(axis=1), shares, self.labels.mean())


def fit_votes(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 4000,
    dimensions: int = 64,
    neighbours: int = 15,
    sharpness: float = 8.0,
) -> NeighbourVotes:
    """Fit on at most most_rows labelled documents, taken by the hash of their id.

    labels has doc_id and label (0 or 1); rows with a null are left out.
    """
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                counts = count_features([(t or "").encode() for t in some.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([c.astype("f2").tobytes() for c in counts], pa.binary()), some.column(2)],
                    ["doc_id", "counts", "label"],
                )

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
    rows = texts.mapInArrow(counted, "doc_id long, counts binary, label int").toPandas()
    if not len(rows):
        raise ValueError("no labelled documents to fit on")
    rows = rows.sort_values(["doc_id", "counts"])
    counts = np.frombuffer(b"".join(rows.pop("counts")), dtype="f2").reshape(len(rows), FEATURES)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    # A few rows at a time are widened, so that the driver needs little memory besides the matrix below.
    blocks = [counts[at : at + 500] for at in range(0, len(counts), 500)]
    # Right singular vectors by way of the small square matrix of feature products.
    products = np.zeros((FEATURES, FEATURES))
    for block in blocks:
        weighted = (block.astype(np.float32) * weights).astype(np.float64)
        products += weighted.T @ weighted
    _, axes = np.linalg.eigh(products)
    projection = np.ascontiguousarray(axes[:, ::-1][:, :dimensions]).astype(np.float32)
    votes = NeighbourVotes(weights, projection, np.zeros((0, dimensions), "f4"), np.zeros(0), neighbours, sharpness)
    return NeighbourVotes(
        weights, projection, np.concatenate([votes.embed(block.astype(np.float32)) for block in blocks]), rows["label"].to_numpy(dtype=np.float32), neighbours, sharpness
    )


def score_documents(docs: DataFrame, votes: NeighbourVotes) -> DataFrame:
    """docs with a score from 0 to 1 in a column named score; higher means label 1 is likelier.

    Reads the column text alone. A null or empty text, and one of under three
    bytes, has no neighbours and gets the share of label 1 in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            encoded = [(t or "").encode() for t in series]
            yield pd.Series(
                np.concatenate(
                    [shared.value.score(count_features(encoded[at : at + 256])) for at in range(0, len(encoded), 256)]
                    or [np.zeros(0)]
                ).astype(float)
            )

    return docs.withColumn("score", score("text"))
