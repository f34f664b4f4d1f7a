"""Phrases that occur together against counting every phrase of every text."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskledger.llm import phrases
from tests.helpers import rows_of
from tests.llm.conftest import make, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_phrases(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j]
            for p, a in frequent.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= f[p[i:j]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                n = totals[lang]
                cuts = [(1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]], n))
        for rank, (score, a, phrase, first, rest, n) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, first, rest, n, -score))
    return Counter(out)


@pytest.fixture(scope="module")
def rows(odd_rows):
    """Odd rows, and texts of few words with piece ends, so that phrases of all lengths are frequent."""
    marks = [" ", " ", " ", "  ", "\t", ". ", "\r\n", "!"]
    short = [
        (100 + k, "".join(w + marks[(k * j) % 8] for j, w in enumerate(words(200, k, 12).split(" "))), lang, "a")
        for k, lang in enumerate(["en", "en", None, "und", "fr", "EN", "en"])
    ]
    return odd_rows + short + [(90, "x\x00  b X\x00  b " * 20, "en", "a")]


@pytest.mark.parametrize("head, tile", [(phrases.HEAD, phrases.TILE), (40, 4), (0, 4)])
def test_phrases_match_brute_force(spark, rows, monkeypatch, head, tile):
    monkeypatch.setattr(phrases, "HEAD", head)  # a small head leaves most phrases to the bit table
    monkeypatch.setattr(phrases, "TILE", tile)
    found = phrases.collocations(make(spark, rows), longest=5, least=6, top=60)
    assert rows_of(found) == brute_phrases(rows, 5, 6, 60)


def test_pairs_are_counted_in_dense_and_sparse_tiles(monkeypatch):
    monkeypatch.setattr(phrases, "TILE", 8)
    draw = np.random.default_rng(4)
    left = np.concatenate([draw.integers(0, 12, 500), draw.integers(0, 5000, 500), phrases.HASHED + draw.integers(0, 3, 50)])
    right = draw.permutation(left)
    found = Counter(dict(zip(zip(*[c.tolist() for c in phrases.count_pairs(left, right)[:2]]), phrases.count_pairs(left, right)[2].tolist())))
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_numbers_are_kept_in_short_rows():
    ids = np.arange(100_000)
    ids[::7] = ids[-1] = phrases.BREAK
    rows = list(phrases._rows_of_ids(ids))
    assert max(len(row) for batch in rows for row in batch.column(0)) < phrases.ROW + 7
    assert phrases._runs(np.concatenate([*phrases._ids_of_rows(iter(rows))])).tolist() == ids.tolist()


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    a, l, r, n = 7_000_000_000_001, 8_000_000_000_003, 9_000_000_000_007, 9_999_999_999_999
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    found = spark.createDataFrame(
        [(2, "en", "a b", a, [l, a], [r, a], None)],
        "length int, lang string, phrase string, f long, heads array<long>, tails array<long>, longer long",
    )
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (totals, found))
    assert [row.score for row in phrases.collocations(found.withColumnRenamed("phrase", "text")).collect()] == [1000 * a * n // (l * r)]


def test_no_phrases_in_empty_tables(spark):
    assert phrases.collocations(make(spark, [])).count() == 0
    assert phrases.collocations(make(spark, [(1, None, None, None), (2, "a b", "en", "a")])).count() == 0
