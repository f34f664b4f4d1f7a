"""Longest repeats inside a set of byte strings, from a run-compressed Burrows-Wheeler transform.

In the sorted order of all suffixes, neighbours share the longest prefixes.
Where two neighbours also follow the same character, which is inside a run of
the transform, their shared prefix is the one found a character earlier, less
one. So only the ends of runs are compared byte by byte and kept as samples;
the lengths for all other positions stream from these in text order. Strings
that repeat each other make few runs, and so few comparisons.
"""

from __future__ import annotations

import numpy as np

_STEP = 7  # characters in a packed key: 9 bits each, 0 for the end of a string


def _packed(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings end to end: characters (1 to 256), characters left in the string, and keys of the next few."""
    text = np.frombuffer(b"".join(strings), dtype=np.uint8).astype(np.int64) + 1
    sizes = np.array([len(s) for s in strings])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    keys = text.copy()
    for k in range(1, _STEP):
        following = np.zeros_like(text)
        following[:-k] = text[k:]
        keys = keys << 9 | np.where(left > k, following, 0)
    return text, left, keys


def _suffix_order(left: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions by the suffixes that start there, each up to the end of its string; equal ones by position."""
    n, known, classes = len(keys), _STEP, 0
    while True:
        order = np.argsort(keys)
        new = np.empty(n, dtype=np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(keys[order]) != 0]))
        found = int(new[order[-1]]) + 1
        if found == n:
            return order
        if found == classes or known >= left.max():
            return np.argsort(new, kind="stable")
        following = np.zeros(n, dtype=np.int64)
        following[:-known] = new[known:] + 1
        keys = new * (n + 1) + np.where(left > known, following, 0)
        classes, known = found, 2 * known


def _shared_prefix(a: np.ndarray, b: np.ndarray, text: np.ndarray, left: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at a and b, inside their strings."""
    most = np.minimum(left[a], left[b])
    length = np.zeros(len(a), dtype=np.int64)
    active = np.arange(len(a))
    while len(active):
        at = length[active]
        room = most[active] - at >= _STEP
        active = active[room]
        at = at[room]
        same = keys[a[active] + at] == keys[b[active] + at]
        active = active[same]
        length[active] += _STEP
    active = np.flatnonzero(length < most)
    while len(active):
        same = text[a[active] + length[active]] == text[b[active] + length[active]]
        active = active[same]
        length[active] += 1
        active = active[length[active] < most[active]]
    return length


def longest_repeats(strings: list[bytes]) -> np.ndarray:
    """For each position of all strings end to end: the longest match from there that also starts elsewhere."""
    text, left, keys = _packed(strings)
    n = len(text)
    order = _suffix_order(left, keys)
    first = np.concatenate([[True], left[:-1] == 1])  # starts of strings
    transform = np.where(first[order], -1, text[order - 1])
    run_end = np.concatenate([(transform[1:] != transform[:-1]) | (transform[1:] < 0), [True]])
    longest = np.zeros(n, dtype=np.int64)
    for at, neighbour, sampled in (
        (order[1:], order[:-1], run_end[:-1]),  # each suffix and the one sorted before it
        (order[:-1], order[1:], run_end[:-1]),  # and the one after it
    ):
        samples = np.zeros(n, dtype=np.int64)
        is_sample = np.ones(n, dtype=bool)
        is_sample[at[~sampled]] = False
        samples[at[sampled]] = _shared_prefix(at[sampled], neighbour[sampled], text, left, keys)
        source = np.maximum.accumulate(np.where(is_sample, np.arange(n), 0))
        np.maximum(longest, samples[source] - (np.arange(n) - source), out=longest)
    return longest
