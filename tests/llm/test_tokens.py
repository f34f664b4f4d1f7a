"""Ids put together from remembered pieces are those of the whole text."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from riskledger.llm import tokens
from riskledger.llm.tokens import PieceTokenizer

TEXTS = [
    "", "It's A Test\n\nÉcole ABC  two  spaces", " leading Words, and words... again!!", "Tab\there\r\nand there",
    "<|endoftext|> has its own id", "a  <|endoftext|>\n B<|startoftext|>", "<|ENDOFTEXT|> Has Not",
    "İstanbul K éà Größe 中文 words", "x1 1x don't we'll 'tis CamelCaseWords", "\0 a b",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(tokenizer, name):
    encoder = PieceTokenizer(tokenizer(name))
    assert encoder.plain_words
    plain = Tokenizer.from_str(tokenizer(name))
    whole = [
        b"".join(i.to_bytes(4, "little") for i in plain.encode(text, add_special_tokens=False).ids)
        for text in TEXTS
    ]
    assert encoder.encode(TEXTS) == whole
    assert encoder.encode(TEXTS[::-1]) == whole[::-1]  # now from memory


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_strings_of_many_alphabets(tokenizer, name, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_BYTES", 200_000)  # so that pieces are forgotten again and again
    signs = "abcXYZ İıßÉéñÅΣςЖя中のकि้אأ\u0301\u0307\u0308\u200d  \n\t.,!?'’\"-_()0123½²ⅫǅŉﬁK"
    draw = random.Random(9)
    texts = ["".join(draw.choices(signs, k=draw.randint(1, 25))) for _ in range(20_000)] + ["ÜNİVERSİTESİ, İstanbul"]
    encoder, plain = PieceTokenizer(tokenizer(name)), Tokenizer.from_str(tokenizer(name))
    found = [ids for k in range(0, len(texts), 500) for ids in encoder.encode(texts[k : k + 500])]
    want = [b"".join(i.to_bytes(4, "little") for i in e.ids) for e in plain.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, found, want) if a != b] == []
