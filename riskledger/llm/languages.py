"""Language of a text by its known words, and by shorter and shorter letter groups of the others.

Words are counted for each language over all learning texts. The most
frequent words are known: each adds the logarithm of its share in every
language. Another word is cut into overlapping groups of letters, its ends
marked, and adds the mean over the longest groups that are known; if none of
five letters is, groups of four are tried, and so on. most_words and most_groups
bound the model, whatever the size of the corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import saved

UNKNOWN = "und"
LONGEST_GROUP = 5
HELD_WORDS = 300_000
HELD_BYTES = 8 << 20
# Every language starts with this many words, spread as in all languages together, so that a rarely seen language
# is not preferred for words that it lacks.
PRIOR = 100
_WORDS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """Runs of letters in lower case."""
    return _WORDS.findall(text.lower())


def letter_groups(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping groups of size characters of all words with marked ends: the word's place in the list, and a key.

    Keys are hashes of 61 bits over the characters, with the size in the last three bits.
    """
    codes = np.frombuffer("".join([f"<{word}>" for word in words]).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
    places = max(len(codes) - size + 1, 0)
    keys = np.zeros(places, dtype=np.uint64)
    for k in range(size):
        keys = (keys ^ codes[k : k + places]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    inside = owner[:places] == owner[size - 1 :]
    return owner[:places][inside], (keys[inside] << np.uint64(3) | np.uint64(size)).view(np.int64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in seen.items() for word, n in words.items()]
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            seen[lang.as_py()].update(letter_words(text.as_py()))
            if sum(map(len, seen.values())) > HELD_WORDS:
                yield flushed()
    if any(seen.values()):
        yield flushed()


def _group_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, words, n = [column.to_pylist() for column in batch.columns]
        lang_of, n = np.array(langs, dtype=object), np.array(n)
        for lang in set(langs):
            own = np.flatnonzero(lang_of == lang)
            some = [words[k] for k in own]
            for size in range(1, LONGEST_GROUP + 1):
                owner, keys = letter_groups(some, size)
                found, place = np.unique(keys, return_inverse=True)
                counts = np.bincount(place, weights=n[own][owner]).astype(np.int64)
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])


def _shares(counts: DataFrame, most: int, langs: list[str], sizes: F.Column) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The most frequent entries, and the logarithm of the share of each in each language.

    Entries of the same size share the probability among themselves.
    """
    n = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{k}") for k, lang in enumerate(langs)]
    wide = counts.groupBy("word").agg(F.sum("n").alias("n"), *n)
    rows = wide.orderBy(F.desc("n"), "word").limit(most).orderBy("word").select("word", sizes, *[f"n{k}" for k in range(len(langs))]).toArrow()
    table = np.array([column.to_numpy() for column in rows.columns[2:]], dtype=np.float64).reshape(len(langs), rows.num_rows).T
    size = rows.column(1).to_numpy()
    for one in np.unique(size):
        seen = table[size == one]
        overall = seen.sum(axis=1, keepdims=True) / seen.sum()
        table[size == one] = np.log((seen + PRIOR * overall) / (seen.sum(axis=0) + PRIOR))
    return rows.column(0), table


@dataclass
class LanguageModel:
    """langs in order; known words with their places in a table of one column for each language; the same for letter groups."""

    langs: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    groups: np.ndarray
    group_scores: np.ndarray

    def scores(self, words: list[str]) -> np.ndarray:
        """What each word adds for each language."""
        place = np.array([self.words.get(word, -1) for word in words], dtype=np.int64)
        out = np.zeros((len(words), len(self.langs)))
        out[place >= 0] = self.word_scores[place[place >= 0]]
        left = np.flatnonzero(place < 0)
        for size in range(LONGEST_GROUP, 0, -1):
            if not len(left) or not len(self.groups):
                break
            owner, keys = letter_groups([words[k] for k in left], size)
            at = np.searchsorted(self.groups, keys).clip(max=len(self.groups) - 1)
            known = self.groups[at] == keys
            owner, at = owner[known], at[known]
            if len(owner):
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                sums = np.add.reduceat(self.group_scores[at], starts)
                out[left[owner[starts]]] = sums / np.diff(np.append(starts, len(owner)))[:, None]
                left = np.delete(left, owner[starts])
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Likeliest language of each text and its probability; "und" and 0 without a letter or if nothing was learned."""
        words = [letter_words(text or "") for text in texts]
        places = {word: k for k, word in enumerate(dict.fromkeys(word for text in words for word in text))}
        scores, out = self.scores(list(places)), []
        for text in words:
            if not self.langs or not any(c.isalpha() for word in text for c in word):
                out.append((UNKNOWN, 0.0))
                continue
            total = scores[[*map(places.__getitem__, text)]].sum(axis=0)
            out.append((self.langs[int(total.argmax())], float(1 / np.exp(total - total.max()).sum())))
        return out


def fit_languages(
    docs: DataFrame, most_words: int = 50_000, most_groups: int = 100_000, most_langs: int = 200
) -> LanguageModel:
    """Learn from all docs (text, lang) that have both.

    most_words, most_groups: entries of the model; the most frequent stay.
    most_langs: number of languages, those with the most different words.
    """
    known = docs.select("lang", "text").dropna()
    counts = known.mapInArrow(_word_counts, "lang string, word string, n long")
    counts = saved(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    top = counts.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_langs)
    langs = sorted(row.lang for row in top.collect())
    groups = counts.mapInArrow(_group_counts, "lang string, word long, n long")
    words, word_scores = _shares(counts, most_words, langs, F.lit(0))
    keys, group_scores = _shares(groups, most_groups, langs, F.col("word") % 8)
    places = {word: k for k, word in enumerate(words.to_pylist())}
    return LanguageModel(langs, places, word_scores, keys.to_numpy(), group_scores)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs (doc_id, text) -> (doc_id, lang_pred, score): the likeliest language and its probability.

    Null texts and texts without a letter give "und" and 0. Ties go to the
    language first in order. Repeated rows stay; other columns are ignored.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: pa.RecordBatch) -> pa.RecordBatch:
            langs, scores = zip(*model.predict(rows.column(1).to_pylist()))
            columns = [rows.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

        for batch in batches:
            # Texts together as long as they are short, so that a word is looked up once for many of them.
            held = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) // HELD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(held)) + 1), batch.num_rows]
            yield from (found(batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)

    return docs.select("doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double")
