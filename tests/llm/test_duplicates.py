"""Exact groups, near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from riskledger.llm import exact_dedup, near_dedup, repeated_text, run_index
from riskledger.operators.components import connected_components
from riskledger.llm.exact_dedup_sql import EXACT_GROUPS_SQL
from tests.helpers import rows_of
from tests.llm.conftest import changed, make, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_exact_groups_match_sql(odd, odd_rows):
    found = exact_dedup.exact_groups(odd, keep="largest")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [row[:2] for row in odd_rows])
    assert rows_of(found) == Counter(con.execute(EXACT_GROUPS_SQL).fetchall())


def test_texts_that_share_a_hash_stay_apart(odd):
    one_hash = lambda text: F.lit("same")
    assert rows_of(exact_dedup.exact_groups(odd, content_hash=one_hash)) == rows_of(exact_dedup.exact_groups(odd))


def test_keep_one_leaves_one_row_of_each_text(odd, odd_rows):
    kept = exact_dedup.keep_one(odd)
    assert kept.columns == odd.columns
    texts = [(row.text or "").translate(LOWER) for row in kept.collect()]
    assert sorted(texts) == sorted({(row[1] or "").translate(LOWER) for row in odd_rows})


def shingles(text, width):
    w = (text or "").translate(LOWER).encode().split()
    return {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}


def brute_components(rows, width, percent):
    sets = [shingles(text, width) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[i] if g == group[j] else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, *_) in zip(group, rows):
        least[g] += [] if doc_id is None else [doc_id]
    return Counter((row[0], len(s), min(least[g], default=None)) for row, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("cell", [near_dedup.CELL_SHINGLES, 900])
def test_near_groups_match_brute_force(spark, odd_rows, monkeypatch, cell):
    monkeypatch.setattr(near_dedup, "CELL_SHINGLES", cell)  # a small cell splits every larger bucket
    draw, base = random.Random(5), words(200, 11)
    near = [(100 + k, changed(base, draw.sample(range(200), k % 12)), "en", "a") for k in range(60)]
    rows = odd_rows + near
    found = near_dedup.near_components(make(spark, rows), width=3, percent=85, rows=6)
    assert rows_of(found.drop("kept")) == brute_components(rows, 3, 85)
    assert found.where("kept != (doc_id <=> component_id)").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(60)] + [(90, 80)], "a long, b long")
    assert rows_of(connected_components(links)) == Counter([(k, 0) for k in range(1, 61)] + [(90, 80)])


def test_longest_repeats_match_brute_force():
    draw = random.Random(3)
    for turn in range(200):
        alphabet = b"ab\x00\xff" if turn % 2 else b"a"
        strings = [bytes(draw.choices(alphabet, k=draw.randint(1, 12))) for _ in range(draw.randint(1, 6))]
        ends = [s[k:] for s in strings for k in range(len(s))]

        def shared(a, b):
            return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

        want = [max([shared(a, b) for j, b in enumerate(ends) if j != i], default=0) for i, a in enumerate(ends)]
        assert run_index.longest_repeats(strings).tolist() == want


@pytest.mark.parametrize("crowd", [repeated_text.MANY_SEGMENTS, 2])
def test_removed_passages_match_brute_force(spark, odd_rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "MANY_SEGMENTS", crowd)
    size, texts = repeated_text.WINDOW, [(row[1] or "").encode() for row in odd_rows]
    seen = Counter(t[k : k + size] for t in texts for k in range(len(t) - size + 1))
    want = Counter()
    for (doc_id, *_), text in zip(odd_rows, texts):
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - size + 1):
            if seen[text[k : k + size]] > 1:
                gone[k : k + size] = True
        left = bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[False], gone]).astype(int)) == 1).sum())
        want[doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()] += 1
    assert rows_of(repeated_text.remove_repeats(make(spark, odd_rows)).drop("kept")) == want


def test_empty_tables(spark):
    empty = make(spark, [])
    assert exact_dedup.exact_groups(empty).count() == 0
    assert near_dedup.near_components(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
