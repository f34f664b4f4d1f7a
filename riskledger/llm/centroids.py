"""Centroid clustering in exact integers, with a rotated filter that spares most distances.

Vectors become integers and are rotated once to their principal axes. Each is
stored with its leading rotated coordinates and the norm of the rest. For a
vector and a centroid, the squared distance of the leading coordinates plus
the squared difference of the two norms never exceeds their squared distance,
so a centroid whose bound lies above the best distance found needs no look at
the full vectors. What is left is compared in 64-bit integers.

A task holds one batch of vectors. Only sums over clusters and over pairs of
components leave the tasks, and only one row for each cluster or component
reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import saved

SCALE = 1024
LEADING = 12
# Squared distances of vectors with larger components might not fit 64 bits.
MOST = 1 << 27
STORED = "vec_id long, vector array<int>, leading array<double>, rest double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _sums(df: DataFrame, partial: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], width: int, kind: str) -> dict:
    """Add up rows of numbers by a small key: partial turns a batch into keys and their rows."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, row in zip(*partial(batch)):
                total[int(key)] = total.get(int(key), 0) + row
        if total:
            rows = np.array(list(total.values()))
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), *map(pa.array, rows.T)], names)

    names = ["key", *[f"v{k}" for k in range(width)]]
    rows = df.mapInArrow(parts, f"key long, {', '.join(f'{name} {kind}' for name in names[1:])}")
    summed = rows.groupBy("key").agg(*[F.sum(name).alias(name) for name in names[1:]])
    return {row[0]: row[1:] for row in summed.collect()}


def integer_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """vectors (vec_id, embedding) -> (vec_id, vector): floor(1024 * x) of each component x.

    Vectors with another number of components, a null or a component that is
    not finite are left out.
    """
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    fits = F.forall(scaled, lambda v: F.abs(v) < MOST)
    return vectors.where((F.size(x) == width) & whole).select(
        "vec_id", F.when(fits, scaled).otherwise(F.raise_error(F.lit("a component is beyond 131072"))).alias("vector")
    )


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes of the vectors as columns, the widest first."""

    def products(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = _matrix(batch.column(1), width).astype(np.float64)
        return np.arange(width), x.T @ x

    rows = _sums(vectors, products, width, "double")
    return np.linalg.eigh(np.array([rows[k] for k in range(width)]))[1][:, ::-1]


def _split(vectors: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, np.ndarray]:
    turned = vectors.astype(np.float64) @ axes
    return turned[:, :leading], np.linalg.norm(turned[:, leading:], axis=1)


def nearest(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector and the squared distance; ties go to the smaller number."""
    near, far = _split(centroids, axes, leading.shape[1])
    norms, lengths = np.sqrt((leading**2).sum(axis=1) + rest**2), np.linalg.norm(centroids, axis=1)
    bounds = np.empty((len(centroids), len(vectors)))
    for k in range(len(centroids)):
        bounds[k] = ((leading - near[k]) ** 2).sum(axis=1) + (rest - far[k]) ** 2
        bounds[k] -= 1e-12 * (norms + lengths[k]) ** 2  # more than rounding can add

    def distance(rows: np.ndarray, numbers: np.ndarray | int) -> np.ndarray:
        return ((vectors[rows].astype(np.int64) - centroids[numbers]) ** 2).sum(axis=1)

    cluster = bounds.argmin(axis=0)
    best = distance(np.arange(len(vectors)), cluster)
    for k in range(len(centroids)):
        rows = np.flatnonzero((bounds[k] <= best) & (cluster != k))
        found = distance(rows, k)
        better = (found < best[rows]) | ((found == best[rows]) & (k < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = k, found[better]
    return cluster, best


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, seed: int = 3) -> DataFrame:
    """vectors (vec_id, embedding) -> one row for each usable vector with its cluster.

    cluster: number of the nearest centroid; distance: squared, in integers;
    cluster_inertia, inertia: distances summed over the cluster and over all;
    centroid_sha256: digest of the centroid's components joined by commas.

    Centroids start as the vectors with the smallest sha256 of "seed:vec_id",
    and each round moves them to the floor of their vectors' means; an empty
    cluster keeps its centroid. Fewer vectors than clusters give fewer
    clusters, none give no rows. Repeated rows count each time; rows without an
    id are used last as first centroids. Other columns are ignored. A component
    beyond 131072 in size ends the job, as its distances may not fit 64 bits.
    """
    ready = integer_vectors(vectors.select("vec_id", "embedding"), width)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = ready.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT)
    axes = _rotation(ready, width)

    def rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width)
            leading, rest = _split(x, axes, LEADING)
            columns = [batch.column(0), _lists(x.astype(np.int32)), _lists(leading), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "leading", "rest"])

    stored = saved(ready.mapInArrow(rotated, STORED), "rotated-vectors")
    centroids = np.array([row.vector for row in first], dtype=np.int64)

    def found(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch.column(1), width)
        return x, *nearest(x, _matrix(batch.column(2), LEADING), batch.column(3).to_numpy(), centroids, axes)

    def members(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x, cluster, _ = found(batch)
        used = np.unique(cluster)
        return used, np.array([[(cluster == k).sum(), *x[cluster == k].sum(axis=0, dtype=np.int64)] for k in used])

    for _ in range(rounds):
        for k, (count, *total) in _sums(stored, members, width + 1, "long").items():
            centroids[k] = [component // count for component in total]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = found(batch)
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    placed = saved(stored.mapInArrow(assigned, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row[0]: row[1] for row in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = vectors.sparkSession.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(totals), "cluster").select(*[field.split()[0] for field in RESULT.split(", ")])


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
