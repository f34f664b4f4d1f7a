"""Near-duplicate documents by MinHash candidates and sequential Bayesian verification.

A document is its set of word shingles. Equal sets collapse first. Bands of
MinHash values put similar sets into common buckets. Inside a bucket, pairs
that are not yet connected compare their signatures batch by batch; a pair is
dropped as soon as the posterior chance that it is similar enough falls below
the miss probability, and what survives is verified on the full sets.

Only connections between components are passed on, never all pairs of a group.
A first round over a few bands connects most of every group; the second looks
at the buckets of all bands that still hold more than one component. Large
buckets are split into cells of bounded size that together cover each pair
of different components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.operators.components import connected_components
from riskledger.session import saved

FIRST_BANDS = 3
CELL_SHINGLES = 400_000
BATCHES = 4


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles; of all words at once where there are fewer than width."""
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    last = len(words) - width + 1
    shingles = hashes[:last].copy()
    for k in range(1, width):
        shingles ^= shingles >> np.uint64(31)
        shingles *= np.uint64(0x9E3779B97F4A7C15)
        shingles += hashes[k : last + k]
    shingles ^= shingles >> np.uint64(32)
    shingles *= np.uint64(0xC2B2AE3D27D4EB4F)
    shingles ^= shingles >> np.uint64(29)
    return np.unique(shingles)


class MinHasher:
    """Signatures with enough bands to miss a pair at the threshold with at most the miss probability."""

    def __init__(self, percent: int, rows: int, miss: float):
        self.rows = rows
        self.bands = math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))
        random = np.random.default_rng(20_240_501)
        self.mask = random.integers(0, 1 << 32, self.bands * rows, dtype=np.uint32)
        self.factor = random.integers(0, 1 << 32, self.bands * rows, dtype=np.uint32) | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.mask), 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(short), 2048):
            block = (short[None, at : at + 2048] ^ self.mask[:, None]) * self.factor[:, None]
            np.minimum(least, block.min(axis=1), out=least)
        return least

    def band_keys(self, shingles: np.ndarray) -> list[int]:
        bands = self.signature(shingles).reshape(self.bands, self.rows)
        return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) - (1 << 63) for k, band in enumerate(bands)]


def least_matches(compared: int, percent: int, miss: float) -> int:
    """Fewest equal values of compared ones that leave a chance of at least miss for the similarity to be reached.

    With a uniform prior, that posterior chance is a binomial tail.
    """
    t, tail = percent / 100, 0.0
    for matches in range(compared + 1):
        tail += math.comb(compared + 1, matches) * t**matches * (1 - t) ** (compared + 1 - matches)
        if tail >= miss:
            return matches
    return compared


def connections(components: list, sets: list[np.ndarray], hasher: MinHasher, percent: int, miss: float) -> Iterator[tuple]:
    """Pairs of components that a similar pair of sets connects, enough of them to join all that belong together."""
    names = list(dict.fromkeys(components))
    number = {name: k for k, name in enumerate(names)}
    group = np.array([number[c] for c in components])
    sizes = np.array([len(s) for s in sets])
    signatures = np.array([hasher.signature(s) for s in sets])
    steps = np.linspace(0, signatures.shape[1], BATCHES + 1).astype(int)
    needed = [least_matches(int(n), percent, miss) for n in steps[1:]]
    ends = np.cumsum(sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(int(codes.max()) + 1, dtype=bool)
    for i in range(len(sets) - 1):
        apart = group[i + 1 :] != group[i]
        apart &= 100 * np.minimum(sizes[i + 1 :], sizes[i]) >= percent * np.maximum(sizes[i + 1 :], sizes[i])
        others = np.flatnonzero(apart) + i + 1
        matches = np.zeros(len(others), dtype=np.int64)
        for start, end, least in zip(steps, steps[1:], needed):
            matches += (signatures[others, start:end] == signatures[i, start:end]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            continue
        own = codes[ends[i] - sizes[i] : ends[i]]
        present[own] = True
        for j in others:
            if group[j] != group[i]:
                shared = int(present[codes[ends[j] - sizes[j] : ends[j]]].sum())
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    yield names[group[i]], names[group[j]]
                    group[group == group[j]] = group[i]
        present[own] = False


def _cells(members: DataFrame, every_pair: bool) -> DataFrame:
    """Deal members (bucket, node, component, size) of buckets with several components into cells.

    Members outside a bucket's largest component are dealt into parts, and so
    are those inside. A cell holds one part of each; with every_pair there is
    a cell for each combination, and one for every two parts from outside.
    """
    parts = members.groupBy("bucket", "component").agg(F.sum("size").alias("size"))
    largest = F.max(F.struct("size", "component"))
    split = (
        parts.groupBy("bucket")
        .agg(largest.alias("main"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil(F.col("main.size") / CELL_SHINGLES).cast("int").alias("inside"),
            F.ceil((F.col("total") - F.col("main.size")) / CELL_SHINGLES).cast("int").alias("outside"),
        )
    )

    def cell(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.cast("int").alias("a"), b.cast("int").alias("b"))

    def upto(n: str) -> Column:
        return F.sequence(F.lit(0), F.col(n) - 1)

    is_main = F.col("component") == F.col("main")
    part = F.pmod(F.xxhash64("node"), F.when(is_main, F.col("inside")).otherwise(F.col("outside"))).cast("int")
    from_main = F.transform(upto("outside"), lambda r: cell("main", r, F.col("part")))
    if every_pair:
        from_rest = F.concat(
            F.transform(upto("inside"), lambda m: cell("main", F.col("part"), m)),
            F.transform(
                F.filter(upto("outside"), lambda r: r != F.col("part")),
                lambda r: cell("rest", F.least(r, "part"), F.greatest(r, "part")),
            ),
        )
    else:
        from_main = F.filter(from_main, lambda c: F.pmod(c["a"], F.col("inside")) == F.col("part"))
        from_rest = F.array(cell("main", F.col("part"), F.pmod(F.col("part"), F.col("inside"))))
    return (
        members.join(split, "bucket")
        .withColumn("part", part)
        .select("bucket", "node", "component", F.explode(F.when(is_main, from_main).otherwise(from_rest)).alias("cell"))
        .select(F.xxhash64("bucket", "cell").alias("cell"), "node", "component")
    )


def near_components(docs: DataFrame, width: int = 5, percent: int = 80, rows: int = 5, miss: float = 1e-5) -> DataFrame:
    """Groups of documents connected by a similarity of at least percent of their shingle sets.

    docs needs doc_id and text; other columns are ignored. Similarity is the
    shared part of all distinct shingles of width words, A to Z lower-cased.
    Returns doc_id, n_shingles, component_id (the smallest id that links lead
    to), kept (whether that is the row's own id). Null and empty texts and
    those without words have no shingles and are linked with nothing. Rows
    with a null id take part, but never give a component its id while it has
    another; alone, they are kept. Repeated rows share their result.
    """
    hasher = MinHasher(percent, rows, miss)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, width) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([hasher.band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "node", "bands"],
            )

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node, shingle_set(text, width).tobytes()) for node, text in zip(*map(pa.Array.to_pylist, batch.columns))]
            found = [(node, raw) for node, raw in found if xxhash.xxh3_128_digest(raw) == node]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], ["node", "shingles"]
            )

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for _, cell in groupby(members, key=lambda row: row[0]):
            _, components, sets = zip(*cell)
            sets = [np.frombuffer(s, dtype=np.uint64) for s in sets]
            if links := list(connections(list(components), sets, hasher, percent, miss)):
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    sketches = saved(
        docs.mapInArrow(sketch, "doc_id long, n_shingles long, node binary, bands array<long>"), "near-sketches"
    )
    with_words = sketches.where("n_shingles > 0")
    nodes = with_words.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")
    )
    banded = nodes.select("node", "doc_id", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = saved(banded.join(shared, "bucket"), "near-members")
    wanted = members.select("node", F.col("doc_id").alias("of")).distinct()
    sets = saved(
        docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("of")))
        .select("node", "text")
        .mapInArrow(full_sets, "node binary, shingles binary")
        .dropDuplicates(["node"]),
        "near-sets",
    )

    labels = wanted.select("node", F.col("node").alias("component"))
    for every_pair in (False, True):
        some = members if every_pair else members.where(F.col("band") < FIRST_BANDS)
        cells = _cells(some.join(labels, "node").select("bucket", "node", "component", "size"), every_pair)
        dealt = cells.join(sets, "node").select("cell", "component", "shingles")
        # A given number of partitions, for cells are small in bytes and large in work.
        links = dealt.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(connect, "a binary, b binary")
        joined = connected_components(links).withColumnRenamed("component", "into")
        labels = saved(
            labels.join(joined.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("into", "component").alias("component")
            ),
            "near-labels",
        )

    least = labels.join(wanted, "node").groupBy("component").agg(F.min("of").alias("component_id"))
    grouped = labels.join(least, "component").select("node", "component_id")
    of_node = nodes.select("node", F.col("doc_id").alias("least")).join(grouped, "node", "left")
    result = with_words.join(of_node.select("node", F.coalesce("component_id", "least").alias("component_id")), "node")
    alone = sketches.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        result.select(columns)
        .union(alone.select(columns))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
