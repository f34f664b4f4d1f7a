"""Clusters against a plain search over all centroids, and languages of held-out texts."""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from riskledger.llm import centroids, languages, quality_votes
from tests.helpers import rows_of
from tests.llm.conftest import make

VECTORS = "vec_id long, embedding array<float>, label int, vector string, cluster string, rest int"


def brute_clusters(rows, clusters, rounds, width):
    kept = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in v])
        for vec_id, v in rows
        if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest() * (row[0] is not None), row[1])
    middle = [v for _, v in sorted(kept, key=order)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))

    for _ in range(rounds):
        groups = [[v for v, k in placed if k == j] for placed in [[(v, nearest(v)[1]) for _, v in kept]] for j in range(len(middle))]
        middle = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, middle)]
    found = [(vec_id, *nearest(v)) for vec_id, v in kept]
    inertia = Counter()
    for _, distance, k in found:
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return Counter((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, d, k in found)


@pytest.mark.parametrize("leading", [1, 5])
def test_clusters_match_a_plain_search(spark, monkeypatch, leading):
    monkeypatch.setattr(centroids, "LEADING", leading)
    draw = random.Random(8)
    rows = [(k, [draw.gauss(k % 5, 0.8) for _ in range(6)]) for k in range(300)]
    rows += [(300, [0.0] * 6), (301, [0.0] * 6), (301, [0.0] * 6), (302, [-1.5] * 6), (None, [90000.0, -90000.0] * 3)]
    rows += [(303, None), (304, []), (305, [1.0] * 5), (306, [None] + [1.0] * 5), (307, [math.nan] * 6), (308, [math.inf] * 6)]
    df = spark.createDataFrame([(*row, 1, "x", "y", 2) for row in rows], VECTORS)
    found = centroids.cluster_vectors(df, clusters=7, rounds=4, width=6)
    assert rows_of(found) == brute_clusters(rows, 7, 4, 6)
    few = df.where("vec_id < 3")
    assert rows_of(centroids.cluster_vectors(few, clusters=7, rounds=2, width=6)) == brute_clusters(rows[:3], 7, 2, 6)
    none = centroids.cluster_vectors(df.where("vec_id > 302"), width=6)
    assert none.columns == found.columns and none.count() == 0


# Made-up sentences from small word lists; no real texts.
WORDS = {
    "en": "the house and garden with green trees where children play under warm morning light".split(),
    "de": "das haus und der garten mit grünen bäumen wo kinder unter warmem morgenlicht spielen".split(),
    "fr": "la maison et le jardin avec des arbres verts où les enfants jouent sous une lumière douce".split(),
}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(2)
    text = lambda lang, n: " ".join(draw.choices(WORDS[lang], k=n))
    rows = [(k, text(lang, 30), lang, "a") for k, lang in enumerate(["en", "en", "en", "de", "fr"] * 12)]
    rows += [(100, None, "en", "a"), (101, "", "de", "a"), (102, "lost in no language", None, "a"), (103, text("fr", 9), "fr", "a")]
    model = languages.fit_languages(make(spark, rows))
    assert model.langs == ["de", "en", "fr"]
    odd = {200: None, 201: "", 202: "12 ²½ _ ?!", 203: "Children play", 204: "gartenhaus grünlich", 205: "x" * 300_000, 206: "ENFANT jouait"}
    held = [(300 + k, text(lang, 6), lang, "b") for k, lang in enumerate(["en", "de", "fr"] * 10)]
    found = languages.identify(make(spark, [(i, t, "xx", "b") for i, t in odd.items()] + held + held[:1]), model).collect()
    by_id = {row.doc_id: row for row in found}
    assert len(found) == len(odd) + len(held) + 1 and all(0 <= row.score <= 1 for row in found)
    assert all(by_id[i].lang_pred == lang for i, _, lang, _ in held)
    assert [by_id[k].lang_pred for k in (200, 201, 202, 203, 204, 206)] == ["und", "und", "und", "en", "de", "fr"]
    assert by_id[205].lang_pred in model.langs


def test_rare_languages_are_not_preferred(spark):
    rows = [(k, " ".join(WORDS["en"]), "en", "a") for k in range(200)] + [(900, "tak nie", "pl", "a"), (901, "rarely", "en", "a")]
    model = languages.fit_languages(make(spark, rows))
    assert [lang for lang, _ in model.predict(["rarely", "tak"])] == ["en", "pl"]


def test_a_small_model_falls_back_to_letter_groups(spark):
    rows = [(k, " ".join(WORDS[lang]), lang, "a") for k, lang in enumerate(WORDS)]
    model = languages.fit_languages(make(spark, rows), most_words=0)
    assert not model.words and model.predict(["bäumen"])[0][0] == "de"
    assert languages.fit_languages(make(spark, [])).predict(["text"]) == [("und", 0.0)]


def test_votes_match_an_exact_neighbour_search_and_see_words(spark):
    draw = random.Random(1)
    # Made-up labels: fluent texts of the same form, good and bad by their words alone.
    text = lambda good: " ".join(draw.choices(WORDS["en"][:7] if good else WORDS["en"][7:], k=40))
    rows = [(k, text(k % 2), "en", "a") for k in range(300)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, label int")
    votes = quality_votes.fit_votes(make(spark, rows), labels)
    found = {row.doc_id: row.score for row in quality_votes.score_documents(make(spark, rows), votes).collect()}
    assert all((found[k] >= 0.5) == bool(k % 2) for k in range(200, 300))
    for k in range(200, 220):
        vector = votes.embed(quality_votes.count_features([rows[k][1].encode()]))[0]
        near = sorted(((float(v @ vector), label) for v, label in zip(votes.vectors, votes.labels)), reverse=True)[: votes.neighbours]
        weights = [max(c, 1e-3) ** votes.sharpness for c, _ in near]
        assert found[k] == pytest.approx(sum(w * label for w, (_, label) in zip(weights, near)) / sum(weights), abs=1e-4)


def test_fitting_needs_little_driver_memory(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat(sha2(string(id), 256), 3) text", "int(id % 2) label")
    tracemalloc.start()
    quality_votes.fit_votes(docs.select("doc_id", "text"), docs.select("doc_id", "label"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
