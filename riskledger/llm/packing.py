"""Pack tokenized documents into windows of near-equal length.

Documents are cut where a window is full; what is left over is balanced by
multiway differencing: each piece starts as a partial partition of its own,
and the two partitions with the largest imbalances merge again and again,
the heaviest window of one with the lightest of the other. If a window comes
out beyond the capacity, the pieces are dealt anew over one window more.

Every task packs its own documents in batches of WINDOWS windows, so nothing
is shuffled and a task holds one batch at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riskledger.llm.tokens import BATCH, end_bytes, worker_tokenizer

WINDOWS = 128
PIECE = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each size, so that the windows' sums are near equal."""
    if windows == 1 or not sizes:
        return np.zeros(len(sizes), dtype=np.int64)
    nodes: list = []
    heap = []
    for k, size in enumerate(sizes):
        loads = np.zeros(windows, dtype=np.int64)
        loads[0] = size
        nodes.append(k)
        heap.append((-size, k, loads))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        loads = heavy + light[::-1]
        order = np.argsort(-loads, kind="stable")
        loads = loads[order] - loads.min()
        nodes.append((a, b, order))
        heapq.heappush(heap, (-int(loads[0]), len(nodes) - 1, loads))
    place = np.empty(len(sizes), dtype=np.int64)
    open_nodes = [(heap[0][1], np.arange(windows))]
    while open_nodes:
        node, where = open_nodes.pop()
        if isinstance(nodes[node], int):
            place[nodes[node]] = where[0]
            continue
        a, b, order = nodes[node]
        of_a = np.empty(windows, dtype=np.int64)
        of_a[order] = where
        open_nodes += [(a, of_a), (b, of_a[::-1])]
    return place


def near_equal_windows(sizes: list[int], capacity: int) -> tuple[np.ndarray, int]:
    """Window of each size and their number: the fewest that differencing fits into the capacity."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        place = differencing(sizes, windows)
        if not sizes or np.bincount(place, sizes).max() <= capacity:
            return place, windows
        windows += 1


class Packer:
    """Takes documents one by one and gives back packed batches of pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.left: list[tuple] = []
        self.held = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        tokens, start = len(ids) // 4, 0
        full = WINDOWS * self.capacity
        while start < tokens:
            if tokens - start >= self.capacity:
                length = self.capacity
                yield doc_id, start, ids[4 * start : 4 * (start + length)], tokens, self.sequence, 0
                self.sequence += 1
            else:
                length = min(tokens - start, full - self.held)
                self.left.append((doc_id, start, ids[4 * start : 4 * (start + length)], tokens))
                self.held += length
                if self.held == full:
                    yield from self.close()
            start += length

    def close(self) -> Iterator[tuple]:
        place, windows = near_equal_windows([len(piece[2]) // 4 for piece in self.left], self.capacity)
        filled = [0] * windows
        for piece, window in zip(self.left, place.tolist()):
            yield *piece, self.sequence + window, filled[window]
            filled[window] += len(piece[2]) // 4
        self.sequence += windows if self.left else 0
        self.left, self.held = [], 0


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents, each with its place in a sequence of at most capacity tokens.

    docs needs doc_id and text; tokenizer is the content of a tokenizer file.
    end_id is added to every document; a null text has only that. Returns doc_id, start, ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset. Rows with the same or
    no doc_id are packed each on their own.
    """
    end = end_bytes(end_id)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer)
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                rows = batch.slice(at, BATCH)
                encoded = encoder.encode([text or "" for text in rows.column(1).to_pylist()])
                out = [
                    piece
                    for doc_id, ids in zip(rows.column(0).to_pylist(), encoded)
                    for piece in packer.add(doc_id, ids + end)
                ]
                if out:
                    yield table(out)
        encoder.rest()
        if out := list(packer.close()):
            yield table(out)

    names = [field.split()[0] for field in PIECE.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(packed, PIECE)
