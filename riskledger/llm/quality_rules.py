"""Quality rules whose thresholds follow the corpus.

Fixed rules first drop texts that are too short or mostly repeat themselves.
For the rest, each language and source gets its own limits: quantile sketches
of four ratios are gathered per language and source, merged where a group is
too small to judge alone, and a document fails where a ratio lies far from its
group's median. Distances are measured on the side of the median that bad
documents leave alone, so limits hold until they are nearly half of a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.session import saved

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stutters"]
#: Ratio, least width that limits are measured in, and whether low values fail too.
RATIOS = {
    "symbol_share": (0.005, False),
    "dup_line_share": (0.03, False),
    "stutter_share": (0.01, False),
    "word_length": (0.3, True),
}
_NO_SYMBOLS = str.maketrans("", "", SYMBOLS)


def text_counts(text: str) -> list[int]:
    """The counts named in COUNTS. Words are runs without ASCII white space."""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeat_words = 0
    if len(seen) < len(windows):
        covered = 0  # words before this index are counted
        for k, window in enumerate(windows):
            if seen[window] > 1:
                repeat_words += k + 3 - max(k, covered)
                covered = k + 3
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    return [
        len(words),
        sum(len(word) for word in words) - (len(raw) - len(text)),
        len(text) - len(text.translate(_NO_SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeat_words,
        sum(map(bytes.__eq__, words, words[1:])),
    ]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [text_counts(text or "") for text in batch.column(3).to_pylist()]
        columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(COUNTS))]
        yield pa.RecordBatch.from_arrays(batch.columns[:3] + columns, ["doc_id", "lang", "source", *COUNTS])


def _ratio(name: str) -> Column:
    top, below = {
        "symbol_share": ("n_symbols", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "stutter_share": ("n_stutters", "n_words"),
        "word_length": ("word_chars", "n_words"),
    }[name]
    return (F.col(top) / F.greatest(F.col(below), F.lit(1))).cast("double")


def limits(counts: DataFrame, reach: float, least_rows: int) -> DataFrame:
    """Per language and source: the lowest and highest value that passes, for each ratio."""
    sketches = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("rows"), *[F.kll_sketch_agg_double(_ratio(r)).alias(r) for r in RATIOS]
    )
    by_lang = sketches.groupBy(F.col("lang").alias("of")).agg(
        *[F.kll_merge_agg_double(r).alias(f"{r}_merged") for r in RATIOS]
    )
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("of")))
    columns = []
    for name, (least_width, low_fails) in RATIOS.items():
        sketch = F.when(F.col("rows") >= least_rows, F.col(name)).otherwise(F.col(f"{name}_merged"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.1, 0.5, 0.9))
        # Bad documents widen the side they lie on: the upper one, or for word lengths the wider one.
        width = F.least(middle - low, high - middle) if low_fails else middle - low
        width = F.greatest(width, F.lit(least_width)) * reach
        columns.append((middle + width).alias(f"{name}_high"))
        if low_fails:
            columns.append((middle - width).alias(f"{name}_low"))
    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *columns)


def judge(docs: DataFrame, reach: float = 6.0, least_rows: int = 200) -> DataFrame:
    """Counts and verdict for each row of docs (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept. reach is how many widths a ratio may
    lie from the median, a width being the distance from there to the outer
    tenth; groups below least_rows use the limits of their whole language. A null text counts as empty and fails; null
    languages and sources form groups of their own.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = saved(docs.select("doc_id", "lang", "source", "text").mapInArrow(_counted, schema), "quality-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    passed = saved(limits(counts.where(~F.col("base_failed")), reach, least_rows), "quality-limits")
    within = F.lit(True)
    for name, (_, low_fails) in RATIOS.items():
        within &= _ratio(name) <= F.col(f"{name}_high")
        if low_fails:
            within &= _ratio(name) >= F.col(f"{name}_low")
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return counts.join(passed, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
    )
