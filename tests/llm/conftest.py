"""Small tables of documents for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, digest string, rows long, node string, size long"


def words(n: int, seed: int, vocabulary: int = 5000) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def changed(text: str, places: list[int]) -> str:
    out = text.split(" ")
    for k in places:
        out[k] = f"new{k}"
    return " ".join(out)


def make(spark, rows):
    """rows of (doc_id, text, lang, source), with extra columns named like ones the operators use inside."""
    return spark.createDataFrame([(*row, "x", 1, "y", 2) for row in rows], COLUMNS)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and long texts, ties and repeated rows next to plain ones."""
    base = words(300, 1)
    return [
        (1, base, "en", "a"), (2, base.upper(), "en", "a"), (3, changed(base, [7]), "en", "b"),
        (4, words(300, 2), "de", None), (5, None, None, "b"), (6, "", "en", "a"), (7, " \n\t ", "en", "c"),
        (8, "Two words", "en", "a"), (9, "two WORDS", "en", "b"), (None, words(80, 3), "en", "a"),
        (10, words(9000, 4), "en", "c"), (11, "Größe ÄÖ " + words(60, 5), "de", "a"), (12, "same line\n" * 80, "en", "a"),
        (13, words(120, 6), "en", "b"), (13, words(120, 6), "en", "b"), (14, "*** $$$ ### " * 60, "en", "a"),
        (15, "a" * 5000, "en", "a"), (16, words(50, 7) + " " + " ".join(base.split(" ")[100:180]), "en", "b"),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return make(spark, odd_rows)


@pytest.fixture(scope="session")
def tokenizer():
    from riskledger.llm.tokens import tokenizer_file

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return tokenizer_file
