"""Remove passages that occur more than once in the corpus, byte for byte.

A passage counts from WINDOW bytes up. Each window of a text is assigned to
its anchor, the least hash of the shorter byte strings inside it, so equal
windows anywhere get the same anchor. Only windows whose anchor occurs twice
go on, as segments of text that hold consecutive windows. Equal segments
collapse; the rest meet by anchor, in tasks that build a run-compressed index
over a bounded number of bytes and read the repeated windows off it.

An anchor shared by very many different segments is split: each of its windows becomes
its own segment, and those are equal or unrelated.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.llm.run_index import longest_repeats
from riskledger.session import saved

WINDOW = 200
GRAM = 64
MANY_SEGMENTS = 4096
HELD_SEGMENTS = 20_000
INDEX_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each position; texts of any length are hashed in blocks."""
    out, block = [], len(_POWERS)
    for at in range(0, len(text) - GRAM + 1, block - GRAM):
        some = text[at : at + block].astype(np.uint64) + np.uint64(1)
        if len(some) < GRAM:
            break
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(some * _POWERS[: len(some)], dtype=np.uint64)])
        hashes = (sums[GRAM:] - sums[:-GRAM]) * _INVERSES[: len(some) - GRAM + 1]
        out.append(hashes[: block - GRAM])
    hashes = np.concatenate(out)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def anchor_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: (first window of each run, anchors)."""
    if len(text) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, width = _gram_hashes(np.frombuffer(text, dtype=np.uint8)), WINDOW - GRAM + 1
    padded = np.full(-(-len(hashes) // width) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(text) - WINDOW + 1
    least = np.minimum(behind[:windows], ahead[width - 1 : width - 1 + windows])
    # A window whose anchor is its first gram ends the run: the next one meets another occurrence.
    ends = (least[1:] != least[:-1]) | (least[:-1] == hashes[: windows - 1])
    starts = np.flatnonzero(np.concatenate([[True], ends]))
    return starts, least[starts].view(np.int64)


def _spans(repeated: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows that start where repeated is true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.astype(np.int8), [0]])))
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        end += WINDOW - 1
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def _segment_marks(text: bytes, starts: np.ndarray) -> list[int]:
    """A short hash of the segment of each run, to tell how many different ones an anchor has."""
    ends = [*starts[1:].tolist(), len(text) - WINDOW + 1]
    return [xxhash.xxh32_intdigest(text[a : b + WINDOW - 1]) - (1 << 31) for a, b in zip(starts.tolist(), ends)]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            rows = batch.slice(at, 500)
            texts = [text.encode() for text in rows.column(1).to_pylist()]
            runs = [anchor_runs(text) for text in texts]
            columns = [pa.array([r[k] for r in runs], pa.list_(kind)) for k, kind in ((0, pa.int32()), (1, pa.int64()))]
            marks = pa.array([_segment_marks(t, r[0]) for t, r in zip(texts, runs)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns, marks], ["digest", "starts", "anchors", "marks"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of the runs listed for each text; windows of a crowded anchor come one by one."""
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            out = []
            for node, text, runs in zip(*[c.to_pylist() for c in batch.slice(at, 100).columns]):
                text = text.encode()
                starts, _ = anchor_runs(text)
                ends = dict(zip(starts.tolist(), [*starts[1:].tolist(), len(text) - WINDOW + 1]))
                for run in runs:
                    start, anchor, end = run["start"], run["anchor"], ends[run["start"]]
                    if run["crowded"]:
                        for k in range(start, end):
                            window = text[k : k + WINDOW]
                            out.append((xxhash.xxh3_64_intdigest(window) - (1 << 63), node, k, window))
                    else:
                        out.append((anchor, node, start, text[start : end + WINDOW - 1]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["anchor", "node", "start", "segment"],
                )


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal segments of a task as one row with their number, so that a common passage is sent on once."""
    names = ["anchor", "segment", "copies"]

    def rows(held: Counter) -> pa.RecordBatch:
        columns = [*zip(*held), held.values()] if held else [[], [], []]
        kinds = (pa.int64(), pa.binary(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

    held: Counter = Counter()
    for batch in batches:
        held.update(zip(*[column.to_pylist() for column in batch.columns]))
        if len(held) >= HELD_SEGMENTS:
            yield rows(held)
            held = Counter()
    yield rows(held)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of distinct segments; rows arrive sorted by anchor and key."""

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*[(a, k, [{"start": s, "end": e} for s, e in spans]) for a, k, spans in found])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kinds = (pa.int64(), pa.int64(), pa.list_(span))
        columns = list(columns) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["anchor", "key", "spans"])

    def found(held: list[tuple]) -> pa.RecordBatch:
        longest = longest_repeats([segment for *_, segment in held])
        out, at = [], 0
        for anchor, key, copies, segment in held:
            repeated = longest[at : at + len(segment) - WINDOW + 1] >= WINDOW
            at += len(segment)
            if copies > 1:  # its copy matches it from every position to the end
                repeated[:] = True
            if spans := _spans(repeated):
                out.append((anchor, key, spans))
        return table(out)

    parts = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    rows = (
        (anchor, key, sum(copies for *_, copies in equal), segment)
        for (anchor, key, segment), equal in groupby(parts, key=lambda row: row[:3])
    )
    held: list[tuple] = []
    copied: list[tuple] = []
    size = 0
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        if all(copies > 1 for _, _, copies, _ in group):  # nothing is left to find
            copied += [(anchor, key, [(0, len(segment))]) for anchor, key, _, segment in group]
            if len(copied) >= 10_000:
                yield table(copied)
                copied = []
            continue
        if len(group) == 1:
            continue
        held += group
        size += sum(len(row[3]) for row in group)
        if size >= INDEX_BYTES:
            yield found(held)
            held, size = [], 0
    if held:
        yield found(held)
    if copied:
        yield table(copied)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans."""
    for batch in batches:
        out = []
        for digest, text, spans in zip(*[c.to_pylist() for c in batch.columns]):
            text, kept, end, removed, runs = text.encode(), [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for part in spans for s in part):
                if span[0] > end or not runs:
                    kept.append(text[end : span[0]])
                    runs += 1
                    removed += span[1] - span[0]
                else:
                    removed += max(0, span[1] - end)
                end = max(end, span[1])
            kept.append(text[end:])
            rest = b"".join(kept)
            out.append((digest, removed, runs, rest, hashlib.sha256(rest).hexdigest()))
        if out:
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                ["digest", "n_removed", "n_spans", "kept", "kept_sha256"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """For each row of docs (doc_id, text): what is left without passages that occur elsewhere, too.

    Every byte goes that lies in a WINDOW-byte string which also starts at
    another place, in the same text or any other; all occurrences go. Returns
    doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining
    bytes; null where nothing was removed), kept_sha256. A null text counts as
    empty. Repeated rows are occurrences of their own, so long ones go whole.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    anchored = saved(
        texts.where(F.octet_length("text") >= WINDOW)
        .mapInArrow(_anchors, "digest string, starts array<int>, anchors array<long>, marks array<int>")
        .withColumn("node", F.monotonically_increasing_id()),
        "repeat-anchors",
    )
    # One row stands for all copies of a text.
    nodes = anchored.groupBy("digest").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies"))
    runs = anchored.select("node", "digest", F.inline(F.arrays_zip("starts", "anchors", "marks")))
    runs = runs.toDF("node", "digest", "start", "anchor", "mark")
    # Copies of a text repeat its places; only an anchor at different places is of use.
    place = F.xxhash64("digest", "start")
    places = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("a"), F.max(place).alias("b"))
    shared = saved(places.where("a != b").select("anchor", "n"), "repeat-shared")
    many = runs.join(shared.where(F.col("n") > MANY_SEGMENTS), "anchor")
    different = many.groupBy("anchor").agg(F.count_distinct("mark").alias("marks"))
    crowded = different.where(F.col("marks") > MANY_SEGMENTS).select("anchor", F.lit(True).alias("crowded"))
    shared = saved(shared.join(crowded, "anchor", "left").drop("n"), "repeat-crowded")
    listed = (
        runs.select("node", "start", "anchor")
        .join(shared, "anchor")
        .groupBy("node")
        .agg(F.collect_list(F.struct("start", "anchor", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("runs"))
        .join(nodes, "node")
    )
    candidates = saved(texts.join(listed, "digest").dropDuplicates(["digest"]), "repeat-candidates")

    segments = candidates.select("node", "text", "runs").mapInArrow(
        _segments, "anchor long, node long, start long, segment binary"
    )
    combined = segments.select("anchor", "segment").mapInArrow(_combined, "anchor long, segment binary, copies long")
    spans = saved(
        combined.select("anchor", F.xxhash64("segment").alias("key"), "segment", "copies")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "key")
        .mapInArrow(_index, "anchor long, key long, spans array<struct<start: long, end: long>>"),
        "repeat-spans",
    )
    moved = F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    marked = (
        segments.select("anchor", F.xxhash64("segment").alias("key"), "node", "start")
        .join(spans, ["anchor", "key"])
        .groupBy("node")
        .agg(F.collect_list(moved).alias("spans"))
    )
    cut = (
        candidates.where("copies = 1")
        .join(marked, "node")
        .select("digest", "text", "spans")
        .mapInArrow(_removed, "digest string, n_removed long, n_spans long, kept binary, kept_sha256 string")
    )
    whole = nodes.where("copies > 1").select("digest")
    nothing = F.lit(hashlib.sha256().hexdigest())
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("digest"))
    copied = whole.select("digest", F.lit(True).alias("whole"))
    changed = cut.withColumn("whole", F.lit(False)).unionByName(copied, allowMissingColumns=True)
    return rows.join(changed, "digest", "left").select(
        "doc_id",
        "n_bytes",
        F.when(F.col("whole"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("whole"), F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("whole"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(F.col("whole"), nothing).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )
