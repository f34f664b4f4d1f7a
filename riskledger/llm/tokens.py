"""Token ids of texts, by a tokenizer file of the tokenizers library.

Natural text repeats its words, so each worker keeps the ids of the pieces it
has met lately. A piece is a word with the space before it, or a line break; the
tokenizers' own rules always cut there, and between a word and the
punctuation after it, so joining the pieces' ids gives exactly the ids of the
whole text. Texts that hold the string of an added token, such as
"<|endoftext|>", are encoded whole, as such a string has an id of its own.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# About what the pieces met lately may take, and those met before them; rare pieces are forgotten.
MOST_BYTES = 40 << 20
# Rows to encode together: enough to ask for a piece once for many texts.
BATCH = 256
# Letters before this one are Latin, and every release of Unicode counts the same ones as letters.
LATIN_END = 0x250
_TWO_SPACES = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= )")
# The apostrophe is left out: it may belong to the letters after it, as in "it's".
_MARKS = string.punctuation.replace("'", "")


def pieces(text: str) -> list[str]:
    """Cut text before spaces and around line breaks; where white space is longer, only before it."""
    if "\0" in text or _TWO_SPACES.search(text):
        return _CUT.split(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


class PieceTokenizer:
    """encode() gives the ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        # In any case, as lowering a text must not make such a string either.
        self.added = re.compile("|".join(added) or "(?!)", re.IGNORECASE)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.word_ends: dict[str, bool] = {}
        upper = f"IT'S {' '.join(string.ascii_uppercase)}"
        self.ignores_case = self._ids([upper]) == self._ids([upper.lower()])
        self.model = self.tokenizer.model
        letters = [letter for letter in map(chr, range(ord("A"), LATIN_END)) if self._stays_letter(letter)]
        self.latin_word = re.compile(f" ?[{''.join(letters)}]+").fullmatch
        # How the model is given each letter and the space before a word; a tokenizer may drop or rewrite them.
        rules = self.tokenizer.pre_tokenizer
        self.given = {}
        if rules:
            self.given = {ord(letter): "".join(part for part, _ in rules.pre_tokenize_str(letter)) for letter in letters}
            self.given[ord(" ")] = rules.pre_tokenize_str(" a")[0][0].removesuffix("a")
        samples = ["Word", " Word", " tokenizers", " qzxv", "Größe", " çelebração"]
        self.plain_words = self._word_ids(samples) == self._ids(samples)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _normal(self, text: str) -> str:
        rules = self.tokenizer.normalizer
        return rules.normalize_str(text) if rules else text

    def _stays_letter(self, letter: str) -> bool:
        return letter.isalpha() and self._normal(letter).isalpha()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words of Latin letters: the rules for cutting text leave them whole, so only the model is asked."""
        tokenize = self.model.tokenize
        given = self._normal("\0".join(words)).translate(self.given).split("\0")
        return [array("I", [token.id for token in tokenize(word)]).tobytes() for word in given]

    def _ends_word(self, letter: str) -> bool:
        """Whether the tokenizer still sees a letter there; a dotted capital I, say, becomes a letter and a mark."""
        if letter not in self.word_ends:
            self.word_ends[letter] = letter.isalpha() and self._normal(letter)[-1:].isalpha()
        return self.word_ends[letter]

    def _learn(self, new: set[str]) -> None:
        words = list(filter(self.latin_word, new)) if self.plain_words else []
        others = list(new.difference(words))
        if words:
            self.known.update(zip(words, self._word_ids(words)))
        self.known.update(zip(others, self._ids(others)))

    def rest(self) -> None:
        """Keep only the pieces met lately, as other work may need the memory between tasks."""
        self.older = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [k for k, text in enumerate(texts) if self.added.search(text)]
        if whole:
            ids = dict(zip(whole, self._ids([texts[k] for k in whole])))
            others = iter(self._from_pieces([text for k, text in enumerate(texts) if k not in ids]))
            return [ids[k] if k in ids else next(others) for k in range(len(texts))]
        return self._from_pieces(texts)

    def _from_pieces(self, texts: list[str]) -> list[bytes]:
        if self.held > MOST_BYTES:
            self.older, self.known, self.held = self.known, {}, 0
        known, older = self.known, self.older
        if self.ignores_case:  # fewer different pieces; other alphabets are left to the tokenizer's own rules
            texts = [text.lower() if text.isascii() else text for text in texts]
        cut = [pieces(text) for text in texts]
        new = set().union(*cut).difference(known)
        self.held += 230 * len(new) + 5 * sum(map(len, new))
        met = [piece for piece in new if piece in older]
        known.update((piece, older[piece]) for piece in met)
        new.difference_update(met)
        ended = {}
        for piece in new:
            word = piece.rstrip(_MARKS)
            if word and word != piece and self._ends_word(word[-1]):
                ended[piece] = word, piece[len(word) :]
        self._learn(new.difference(ended).union(*ended.values()).difference(known))
        known.update((piece, known[word] + known[marks]) for piece, (word, marks) in ended.items())
        return [b"".join(map(known.__getitem__, text)) for text in cut]


@lru_cache(maxsize=2)
def worker_tokenizer(content: str) -> PieceTokenizer:
    """The tokenizer of this Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceTokenizer(content)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, read where the job starts; TOKENIZER_DIR names the default folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def end_bytes(end_id: int) -> bytes:
    return array("I", [end_id]).tobytes()
