"""Mixing, quality, pseudonyms, token files, packing and fixity on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskledger.llm import fixity, mixing, packing, pseudonyms, quality_rules, quality_votes, token_store
from riskledger.llm.elias_fano import EliasFano
from tests.helpers import rows_of
from tests.llm.conftest import make, words


def targets(sizes: dict, weights, most):
    """Shares by weight; full sources leave the rest to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in full}
        left, free = left - sum(most * sizes[s] for s in full), free - full
    return out


def test_mix_meets_its_targets(spark, odd, odd_rows, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 2)
    found = mixing.mix(odd).collect()
    sizes = defaultdict(int)
    for _, text, _, source in odd_rows:
        sizes[source] += len((text or "").encode().split())
    want, source_of = targets(sizes, (5, 2, 1), 3), {row[0]: row[3] for row in odd_rows}
    taken = defaultdict(int)
    for row in found:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(want[source])
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[s] - want[s]) <= 121 for s in want)  # the repeated row may end a sample twice
    assert rows_of(mixing.mix(odd)) == rows_of(mixing.mix(odd))
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert sum(len(r.text.encode().split()) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix(make(spark, [])).count() == 0


def test_quality_counts_and_limits(spark, odd, odd_rows):
    found = {row.doc_id: row for row in quality_rules.judge(odd).collect()}
    for doc_id, text, *_ in odd_rows:
        text = text or ""
        w = text.encode().split()
        triples = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        seen = Counter(triples)
        covered = {k + j for k, t in enumerate(triples) if seen[t] > 1 for j in range(3)}
        full = [line for line in text.split("\n") if line.encode().split()]
        row = found[doc_id]
        assert (row.n_words, row.word_chars) == (len(w), sum(len(x.decode()) for x in w))
        assert (row.n_symbols, row.n_repeat_words) == (sum(c in "#*$%&|<>" for c in text), len(covered))
        assert row.n_dup_lines == len(full) - len(set(full))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (row.base_failed and row.kept)
    rows = [(k, words(100, k) + (" ***" * 90 if k % 10 == 0 else ""), "en", f"s{k % 3}") for k in range(300)]
    verdict = quality_rules.judge(make(spark, rows), least_rows=50).where("not base_failed").collect()
    assert {row.doc_id for row in verdict if not row.kept} <= {k for k in range(0, 300, 10)}
    assert quality_rules.judge(make(spark, [])).count() == 0


def test_quality_limits_hold_where_many_documents_are_bad(spark):
    # Made-up junk: two of five documents of each source, bad in one way for each source.
    junk = {
        "symbols": lambda text: text.replace(" ", " #$* "),
        "lines": lambda text: text + "\nRead more" * 30,
        "stutters": lambda text: " ".join(f"{w} {w}" for w in text.split(" ")),
        "long words": lambda text: text.replace(" w", "wwwwwwwwww w"),
    }
    rows = []
    for source, spoil in junk.items():
        for k in range(300):
            text = words(150, len(rows)).replace(" w1", "\nw1")
            rows.append((len(rows), spoil(text) if k % 5 < 2 else text, "en", source))
    verdict = quality_rules.judge(make(spark, rows)).collect()
    assert not any(row.base_failed for row in verdict)
    assert {row.doc_id for row in verdict if row.kept} == {row[0] for row in rows if row[0] % 300 % 5 >= 2}


def test_votes_are_right_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").withColumnRenamed("quality", "label")
    held_out = F.col("doc_id") % 4 == 0
    votes = quality_votes.fit_votes(docs, labels.where(~held_out).withColumn("label", F.col("label").cast("int")))
    tested = quality_votes.score_documents(docs.join(labels.where(held_out), "doc_id"), votes).collect()
    right = sum((row.score >= 0.3) == (row.label == 1) for row in tested)
    assert right >= 0.95 * len(tested) > 50
    odd_texts = make(spark, [(1, None, "en", "a"), (2, "", "en", "a"), (3, "x" * 200_000, "en", "a")])
    assert all(0 <= row.score <= 1 for row in quality_votes.score_documents(odd_texts, votes).collect())


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up numbers; the cards have right check digits, the last ones of each kind fail their check.
    texts = ["4111 1111 1111 1111 and 4111111111111112", "+1 (212) 555-0199, 10.1.2.3, 300.1.1.1", "x@y.example.com",
             "2024-02-29 31.12.1999 02/30/2020", "10.1.2.3", None, ""]
    docs = make(spark, [(k, text, "en", "a") for k, text in enumerate(texts)])
    first, second, mail, dates, again, null, empty = pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()
    card = first.text[:19]
    digits = [int(c) for c in card if c != " "]
    assert re.fullmatch(r"4\d{3}( \d{4}){3} and 4111111111111112", first.text) and not card.startswith("4111 1111 1")
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}, (\d+\.){3}\d+, 300\.1\.1\.1", second.text)
    assert again.text == second.text.split(", ")[1] != "10.1.2.3"
    assert "y.example" not in mail.text and dates.text.endswith("02/30/2020") and dates.n_replaced == 2
    assert (null.text, null.n_replaced, empty.text) == (None, 0, "")
    values = spark.range(73_049).select(pseudonyms.permuted(F.col("id"), *pseudonyms.DAYS, "key", "date").alias("v"))
    assert values.agg(F.countDistinct("v"), F.min("v"), F.max("v")).first()[:] == (73_049, 0, 73_048)


def test_pseudonyms_cover_other_countries_numbers(spark):
    # Made-up or published sample numbers; those in kept fail their check or are no personal numbers.
    values = ["+49 30 12345678", "+44 20 7946 0958", "+15551234567", "+353 1 234 5678", "3782 822463 10005", "378282246310005",
              "6212345678900000003", "4222222222222", "DE89 3704 0044 0532 0130 00", "DE89370400440532013000",
              "GB29 NWBK 6016 1331 9268 19", "AT61 1904 3002 3457 3201", "PL61 1090 1014 0000 0712 1981 2874",
              "2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "3/4/2020", "3.4.2020", "4111 1111 1111 1111"]
    security_code = "4111 1111 1111 1111 124"
    kept = ["DE88 3704 0044 0532 0130 00", "3782 822463 10006", "12:30:45", "std::add", "GB29", "13/4/2020"]
    rows = [(k, f"see {v} BIC, ok", "en", "a") for k, v in enumerate([*values, *kept, security_code])]
    found = [r.text[4:-8] for r in pseudonyms.pseudonymise(make(spark, rows), "key").orderBy("doc_id").collect()]
    new = dict(zip([*values, *kept, security_code], found))
    assert new[security_code] == new["4111 1111 1111 1111"] + " 124"
    assert [new[v] for v in kept] == kept

    def plain(text):
        return re.sub(r"[ -]", "", text)

    for value in values:
        assert new[value] != value
        if ":" not in value and "/" not in value and value != "3.4.2020":
            assert re.sub(r"\d", "0", new[value]) == re.sub(r"\d", "0", value)
        if value[0].isalpha():
            account = plain(new[value])
            assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
        elif value[0] != "+" and len(plain(value)) > 12 and ":" not in value:
            digits = [int(c) for c in plain(new[value])][::-1]
            assert sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(digits)) % 10 == 0
    assert [new[v][:4].strip() for v in values[:4]] == ["+49", "+44", "+1" + new["+15551234567"][2:4], "+353"]
    assert plain(new[values[4]]) == new[values[5]] and plain(new[values[8]]) == new[values[9]]
    assert new["2001:db8::1"] == new["2001:0DB8:0:0:0:0:0:1"] and re.fullmatch(r"([0-9a-f]{4}:){7}[0-9a-f]{4}", new["2001:db8::1"])


@pytest.mark.parametrize("values", [[], [0], [5, 5, 5], list(range(0, 90_000, 7)), [0] * 600 + [10**7]])
def test_elias_fano_round_trip(values):
    code = EliasFano.encode(np.array(values, dtype=np.int64))
    assert code.decode().tolist() == values
    assert all(code.select(k) == values[k] for k in range(0, len(values), 97))


def encoded(content, texts, end):
    whole = Tokenizer.from_str(content)
    return [whole.encode(text or "", add_special_tokens=False).ids + [end] for text in texts]


SPACES = ["a  b", " lead", "trail ", "a \n b\n\n c\t d", "it's  we'll", "x  y", "12 345 ,,, !", "\n", "   ", "one <|endoftext|> two"]


def test_token_store_round_trip(spark, odd_rows, tokenizer, scratch_dir):
    content = tokenizer("byte_bpe_50k.json")
    rows = odd_rows + [(100 + k, text, "en", "a") for k, text in enumerate(SPACES)]
    token_store.write_store(make(spark, rows), f"{scratch_dir}/store", content, shard_tokens=500)
    found = sorted(token_store.read_store(spark, f"{scratch_dir}/store").collect(), key=lambda r: r.start)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    want = encoded(content, [row[1] for row in ordered], 0)
    assert [r.doc_id for r in found] == [row[0] for row in ordered]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == want
    assert [r.start for r in found] == [0, *np.cumsum([len(ids) for ids in want])[:-1].tolist()]
    assert token_store.read_document(spark, f"{scratch_dir}/store", 11) == want[[r[0] for r in ordered].index(11)]
    assert token_store.read_document(spark, f"{scratch_dir}/store", 999) is None


def test_packing_places_every_token_once(spark, odd_rows, tokenizer):
    content = tokenizer("word_bpe_49k.json")
    rows = [(k, row[1], "en", "a") for k, row in enumerate(odd_rows)] + [(50 + k, t, "en", "a") for k, t in enumerate(SPACES)]
    pieces = packing.pack(make(spark, rows), content, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        by_doc[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, len(ids)))
    for (doc_id, *_), ids in zip(rows, encoded(content, [row[1] for row in rows], 1)):
        assert sum((part for _, part in sorted(by_doc[doc_id])), []) == ids
    for parts in by_sequence.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1].tolist()]
        assert sum(n for _, n in parts) <= 256
    assert packing.pack(make(spark, []), content).count() == 0


def test_differencing_balances_windows():
    sizes = np.random.default_rng(1).integers(1, 900, 400).tolist()
    place, windows = packing.near_equal_windows(sizes, 2048)
    loads = np.bincount(place, sizes)
    assert loads.max() <= 2048 and loads.max() - loads.min() < 100 and windows <= sum(sizes) / 2048 + 3


def test_audit_finds_damaged_ranges(spark, scratch_dir):
    # Made-up pages; the second copy is damaged on purpose.
    pages = spark.createDataFrame([(k, f"http://x/{k}", f"<p>{k} é</p>\r\n" * (k % 5)) for k in range(300)] + [(None, None, None)],
                                  "id long, url string, html string").coalesce(2)
    damaged = F.when(F.col("id").isin(3, 251), F.translate("html", "p", "q")).otherwise(F.col("html"))
    copies = []
    for name, body in (("a", F.col("html")), ("b", damaged)):
        fixity.write_warc(pages.select(fixity.warc_record(F.col("url"), body, F.col("id"), "2026-01-01T00:00:00Z")), f"{scratch_dir}/{name}")
        copies.append(fixity.read_warc(spark, f"{scratch_dir}/{name}", name=r"part-(\d+)"))
    found = fixity.audit(*copies).collect()
    assert {(row.target, row.state) for row in found} == {("http://x/3", "changed"), ("http://x/251", "changed")}
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/a/*.gz").collect()
    import gzip

    whole = {re.search(r"part-(\d+)", f.path)[1]: gzip.decompress(f.content) for f in files}
    for row in copies[0].collect():
        record = whole[row.file][row.offset : row.offset + row.length]
        assert record.startswith(b"WARC/1.0\r\n") and record.endswith(b"\r\n\r\n") and row.target.encode() in record
    assert sum(len(content) for content in whole.values()) == copies[0].agg(F.sum("length")).first()[0]
    assert fixity.audit(copies[0], copies[0]).count() == 0
    assert fixity.audit(copies[0].limit(0), copies[0].limit(0)).count() == 0


def test_pseudonyms_of_long_runs_and_own_column_names(spark):
    # Made-up texts that would cost squared time or a deep stack if matches could be taken back.
    runs = ["x@" + "a." * 20_000, "%41" * 350_000, "a-" * 300_000 + "@b", "1.2." * 100_000, "1:" * 200_000]
    docs = spark.createDataFrame([(t, "v", "c") for t in [*runs, "to ann@mail.org", None]], "text string, `values` string, Changed string")
    found = pseudonyms.pseudonymise(docs, "key").collect()
    assert {(row["values"], row["Changed"]) for row in found} == {("v", "c")}
    texts = [row.text for row in found]
    assert texts[1:5] == runs[1:5] and texts[5].endswith("@example.com") and texts[6] is None
    assert pseudonyms.pseudonymise(docs.limit(0), "key").count() == 0
