"""Word pairs and longer phrases that occur together more often than chance, by language.

Words get numbers by frequency, so the pairs of frequent words lie close
together. Tasks split pairs into tiles of TILE by TILE numbers: a well filled
tile is counted by direct addressing in a dense array, all other pairs are
sorted and counted in runs. Pairs that reach the least count are numbered by
frequency themselves, and pairs of overlapping pairs are the next longer
phrases: the same step gives phrases of any length, and a phrase is only
counted where both of its shorter parts are frequent.

Workers hold the HEAD most frequent phrases of one length. The others keep a
hashed number of 61 bits; a bit table of fixed size tells which of those can be
frequent, so what a worker holds does not grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskledger.session import saved

HEAD = 1 << 18
TILE = 1 << 9
BITS = 1 << 26
HASHED = 1 << 61
LONGEST_HEAD_WORD = 100
HELD_WORDS = 500_000
HELD_PAIRS = 4_000_000
ROW = 1 << 9  # numbers in a stored row
ROWS_AT_ONCE = 1 << 10
NO_LANG = "und"
BREAK = -1

_LETTERS = bytes(range(256)).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))
# Ends of pieces become a byte that no UTF-8 text holds.
_CLEAN = _LETTERS.translate(bytes.maketrans(b".,;:!?\n\v\f\r", b"\xff" * 10))


def piece_words(text: bytes) -> list[bytes]:
    """Words of a text in order, with b"\\xff" wherever a piece ends."""
    return text.translate(_CLEAN).replace(b"\xff", b" \xff ").split()


def word_key(lang: str, word: bytes) -> int:
    digest = hashlib.blake2b(word, digest_size=8, key=lang.encode()[:64]).digest()
    return int.from_bytes(digest, "little") % HASHED | HASHED


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashed numbers of pairs of numbers."""
    x = left.astype(np.uint64)
    for add in (right.astype(np.uint64), np.uint64(0)):  # the mixing step of splitmix64, once for each part
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9) + add
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return (x % np.uint64(HASHED) | np.uint64(HASHED)).astype(np.int64)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their counts."""
    tiles = -(-HEAD // TILE)
    head = (left < HEAD) & (right < HEAD)
    tile = np.where(head, left // TILE * tiles + right // TILE, tiles * tiles)
    full = np.bincount(tile, minlength=tiles * tiles + 1) >= TILE * TILE // 8
    full[-1] = False
    dense = np.flatnonzero(full[tile])
    dense = dense[np.argsort(tile[dense], kind="stable")]
    out = []
    for rows in np.split(dense, np.flatnonzero(np.diff(tile[dense])) + 1) if len(dense) else []:
        counts = np.bincount(left[rows] % TILE * TILE + right[rows] % TILE)
        cells = np.flatnonzero(counts)
        base = left[rows[0]] // TILE * TILE, right[rows[0]] // TILE * TILE
        out.append((base[0] + cells // TILE, base[1] + cells % TILE, counts[cells]))
    sparse = ~full[tile]
    left, right = left[sparse], right[sparse]
    if len(left):
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(left) != 0) | (np.diff(right) != 0)]))
        out.append((left[starts], right[starts], np.diff(np.append(starts, len(left)))))
    return tuple(np.concatenate(column) for column in zip(*out)) if out else (left, right, left)


@F.pandas_udf(LongType())
def _pair_key(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series(pair_keys(left.to_numpy(), right.to_numpy()))


@dataclass
class Known:
    """The frequent phrases of one length as workers see them: the head's entries in order, and bits for the others."""

    head: pa.Table
    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys % BITS
        return (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


def _numbered(phrases: DataFrame, in_head: Column, names: list[str], step: str) -> tuple[DataFrame, Known]:
    """Give phrases (.., key, f) a number id: their rank by frequency within the head, else their key."""
    ranked = phrases.where(in_head).orderBy(F.desc("f"), "key", *names).limit(HEAD)
    place = F.row_number().over(Window.orderBy(F.desc("f"), "key", *names)) - 1  # at most HEAD rows
    head = saved(ranked.select(*names, place.cast("long").alias("id")), f"{step}-head")
    every = phrases.join(head, names, "left").withColumn("id", F.coalesce("id", "key"))
    every = saved(every.drop("key"), step)
    at = F.col("id") % BITS
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int")))
    rows = every.where(F.col("id") >= HASHED).groupBy(F.floor(at / 64).alias("at")).agg(word.alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, dtype=np.uint64)
    bits[rows.column(0).to_numpy()] = rows.column(1).to_numpy().astype(np.int64).view(np.uint64)
    return every, Known(head.orderBy("id").toArrow(), bits)


def _runs(ids: np.ndarray) -> np.ndarray:
    """Leave out numbers without a neighbour and repeated breaks; ids starts and ends with a break."""
    gap = ids == BREAK
    alone = np.zeros(len(ids), dtype=bool)
    alone[1:-1] = ~gap[1:-1] & gap[:-2] & gap[2:]
    ids = ids[~alone]
    gap = ids == BREAK
    return ids[~(gap & np.concatenate([[False], gap[:-1]]))]


def _rows_of_ids(ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """ids in rows of about ROW numbers, each from one break up to before another; the last break is left out.

    Spark reads thousands of rows at once, so long rows would bring a whole file into memory.
    """
    breaks = np.flatnonzero(ids == BREAK)
    cuts = np.unique(np.append(breaks[np.searchsorted(breaks, np.arange(0, breaks[-1], ROW))], breaks[-1]))
    if len(cuts) > 1:
        rows = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids[: breaks[-1]], pa.int64()))
        yield pa.RecordBatch.from_arrays([rows], ["ids"])


def _ids_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers of some rows at a time, with a break at both ends."""
    for batch in batches:
        for k in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield np.append(batch.column(0).slice(k, ROWS_AT_ONCE).flatten().to_numpy(), BREAK)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: dict[str, Counter] = defaultdict(Counter)

    def flushed() -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            words.pop(b"\xff", None)
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string())]
            columns += [pa.array([word_key(lang, w) for w in words], pa.int64()), pa.array(list(words.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "key", "f"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            seen[lang.as_py()].update(piece_words(text.as_py()))
            if sum(map(len, seen.values())) > HELD_WORDS:
                yield from flushed()
    yield from flushed()


class _WordNumbers(dict):
    """Numbers of one language's head words; others are looked up in the bit table."""

    def __init__(self, lang: str, known: Known):
        super().__init__({b"\xff": BREAK})
        self.lang, self.known, self.more = lang, known, known.bits.any()

    def __missing__(self, word: bytes) -> int:
        if not self.more:
            return BREAK
        key = word_key(self.lang, word)
        return key if self.known.may_hold(np.array([key]))[0] else BREAK


def _word_ids(docs: DataFrame, known: Known) -> DataFrame:
    """Numbers of all texts' frequent words, in runs."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, _WordNumbers] = {}
        for lang, word, number in zip(*[column.to_pylist() for column in known.head.columns]):
            if lang not in langs:
                langs[lang] = _WordNumbers(lang, known)
            langs[lang][word.encode()] = number
        parts, size = [np.array([BREAK])], 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                numbers = langs.get(lang.as_py()) or langs.setdefault(lang.as_py(), _WordNumbers(lang.as_py(), known))
                parts.append(np.array([*map(numbers.__getitem__, piece_words(text.as_py())), BREAK]))
                size += len(parts[-1])
                if size > HELD_PAIRS:
                    yield from _rows_of_ids(_runs(np.concatenate(parts)))
                    parts, size = [np.array([BREAK])], 0
        yield from _rows_of_ids(_runs(np.concatenate(parts)))

    return docs.mapInArrow(numbered, "ids array<long>")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([[BREAK], *parts])
        pairs = (ids[:-1] != BREAK) & (ids[1:] != BREAK)
        columns = count_pairs(ids[:-1][pairs], ids[1:][pairs])
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["left", "right", "f"])

    parts: list[np.ndarray] = []
    for ids in _ids_of_rows(batches):
        parts.append(ids)
        if sum(map(len, parts)) > HELD_PAIRS:
            yield from counted(parts)
            parts = []
    yield from counted(parts)


def _pair_ids(ids: DataFrame, known: Known) -> DataFrame:
    """Numbers of the frequent pairs of neighbours in ids, each in the place of its left part."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right, number = [column.to_numpy() for column in known.head.columns]
        order = np.lexsort((right, left))
        left, right, number = left[order], right[order], number[order]
        keys = pair_keys(left, right)
        by_key = np.argsort(keys)
        keys, left, right, number = keys[by_key], left[by_key], right[by_key], number[by_key]
        for a in _ids_of_rows(batches):
            out = np.full(len(a), BREAK)
            places = np.flatnonzero((a[:-1] != BREAK) & (a[1:] != BREAK))
            key = pair_keys(a[places], a[places + 1])
            out[places] = np.where(known.may_hold(key), key, BREAK)
            if len(keys):
                at = np.searchsorted(keys, key).clip(max=len(keys) - 1)
                same = (left[at] == a[places]) & (right[at] == a[places + 1])
                out[places[same]] = number[at[same]]
            yield from _rows_of_ids(_runs(out))

    return ids.mapInArrow(numbered, "ids array<long>")


def frequent_phrases(docs: DataFrame, longest: int = 5, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """Number of words of each language, and all phrases of 1 to longest words that occur at least so often.

    Phrases carry length, lang, phrase, f, heads and tails: the counts of their
    first 1, 2, .. words and of their last 1, 2, .. words; and longer: the
    highest count of a phrase of one word more around them, null without one.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = docs.mapInArrow(_word_counts, "lang string, phrase string, key long, f long")
    words = saved(words.groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f")), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    short = F.octet_length("phrase") <= LONGEST_HEAD_WORD
    now, known = _numbered(words.where(F.col("f") >= least), short, ["lang", "phrase"], "phrases-1")
    counts = F.array("f")
    now = now.select("id", "lang", "phrase", F.col("phrase").alias("last"), "f", counts.alias("heads"), counts.alias("tails"))
    ids, every = saved(_word_ids(docs, known), "phrase-ids-1"), None
    for length in range(1, longest + 1):
        around = None
        if length < longest:
            pairs = ids.mapInArrow(_pair_counts, "left long, right long, f long")
            pairs = pairs.groupBy("left", "right").agg(F.sum("f").alias("f")).where(F.col("f") >= least)
            pairs = pairs.withColumn("key", _pair_key("left", "right"))
            pairs, known = _numbered(pairs, F.lit(True), ["left", "right"], f"phrases-{length + 1}")
            around = pairs.select(F.col("left").alias("id"), "f").union(pairs.select("right", "f"))
            around = around.groupBy("id").agg(F.max("f").alias("longer"))
        found = now.join(around, "id", "left") if around else now.withColumn("longer", F.lit(None).cast("long"))
        found = found.select(F.lit(length).alias("length"), "lang", "phrase", "f", "heads", "tails", "longer")
        every = every.union(found) if every else found
        if around:
            ids = saved(_pair_ids(ids, known), f"phrase-ids-{length + 1}")
            left = now.select(F.col("id").alias("left"), "lang", "phrase", "heads")
            right = now.select(F.col("id").alias("right"), "last", "tails")
            now = saved(
                pairs.join(left, "left").join(right, "right").select(
                    "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f",
                    F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails"),
                ),
                f"phrase-texts-{length + 1}",
            )
    return totals, every


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """docs (lang, text) -> the top phrases of each language: lang, rank, phrase, a, l, r, n, score.

    a: how often the phrase occurs; n: words of the language. Of all cuts into
    two parts that occur l and r times, the one with the lowest score
    1000 * a * n / (l * r), rounded down, counts. A phrase that never occurs
    outside a longer one of up to longest words is left to that one. Null
    languages count as "und", null texts as empty; repeated rows count each
    time, and other columns are ignored. No frequent phrase gives no row.
    """
    totals, phrases = frequent_phrases(docs, longest, least)
    own = phrases.where((F.col("length") > 1) & (F.coalesce("longer", F.lit(0)) < F.col("f"))).join(totals, "lang")

    def cut(k: Column) -> Column:
        """The score of cutting a phrase after k words, in decimals of up to 38 digits."""
        l, r = F.col("heads")[k - 1], F.col("tails")[F.col("length") - k - 1]
        a, n, first, rest = [c.cast("decimal(16,0)") for c in (F.col("f"), F.col("n"), l, r)]
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, first * rest)
        return F.struct(score.alias("score"), k.alias("k"), l.alias("l"), r.alias("r"))

    lowest = F.array_min(F.transform(F.sequence(F.lit(1), F.col("length") - 1), cut))
    scored = own.select("lang", "phrase", F.col("f").alias("a"), "n", lowest.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
