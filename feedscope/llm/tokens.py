"""Token ids of whole texts by a public tokenizer file, a column at a time.

A tokenizer cuts a text into pieces before it looks up ids, and no piece holds
a word and white space after it. So a text's ids are those of its words, one
after another. A batch of texts is split into words and reduced to distinct
words by Arrow; only words that this worker process has not met go to the
tokenizer, and the ids are put together again by Arrow. Texts with unusual
white space or a special token are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: The id that ends a document.
END = 0
#: Control characters, white space outside ASCII blanks, invisible characters, special tokens.
_UNUSUAL = (
    r"[\x00-\x08\x0e-\x1f\x7f-\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}-\x{202f}\x{205f}-\x{2064}\x{3000}\x{feff}]"
    r"|<\|"
)
#: Blanks that are not one space or one line break between two words.
_IRREGULAR = r"|[ \n][ \n]|^[ \n]|[ \n]$|[\t\r\v\f]"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A run of letters and a run of marks: two pieces for either kind of vocabulary.
_PLAIN = re.compile(rf"( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)").fullmatch
_MARKS = string.punctuation.replace("'", "")
_OPEN, _BREAK = "\x02", "\x03"
_MARK, _NONE = pa.scalar(_OPEN, pa.large_string()), pa.scalar("", pa.large_string())
#: Bytes of text, and distinct words, that a worker process holds at once; a longer text is still encoded whole.
_CHUNK = 1 << 23
_MOST_WORDS = 1_000_000


class WordEncoder:
    """Encode columns of text to unsigned 32-bit ids."""

    def __init__(self, path: str, most_words: int = _MOST_WORDS):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Without a normalizer, the blank before a word belongs to the word's piece.
        self.blank_counts = spec.get("normalizer") is None
        self.whole_only = _UNUSUAL + _IRREGULAR * self.blank_counts
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.shown = {c: level.pre_tokenize_str(chr(c))[0][0] for c in (32, *range(0xC0, 0x100))}
        # Words of letters only, the marks that follow such words, and all other words.
        self.letters: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.others: dict[str, bytes] = {}
        self.most_words = most_words

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece of letters or marks."""
        if not self.blank_counts:
            piece = piece.lower()
        shown = piece.replace(" ", self.shown[32]) if piece.isascii() else piece.translate(self.shown)
        return array("I", [token.id for token in self.model.tokenize(shown)]).tobytes()

    def _learn(self, word: str) -> bytes:
        """Ids of a word that is not among the known words of letters."""
        letters = word.rstrip(_MARKS)
        marks = word[len(letters):]
        if letters in self.letters and marks in self.marks:
            return self.letters[letters] + self.marks[marks]
        if word in self.others:
            return self.others[word]
        if self.blank_counts:
            text = "\n" if word == _BREAK else word[1:] if word[:1] == _OPEN else f" {word}"
        else:
            text = word
        if plain := _PLAIN(text):
            if letters not in self.letters:
                same = None if self.blank_counts else self.letters.get(letters.lower())
                self.letters[letters] = self._piece(plain[1]) if same is None else same
            if marks not in self.marks:
                self.marks[marks] = self._piece(marks) if marks else b""
            return self.letters[letters] + self.marks[marks]
        self.others[word] = np.array(self.whole(text), "<u4").tobytes() if text else b""
        return self.others[word]

    def _words(self, texts: pa.Array) -> pa.ListArray:
        if not self.blank_counts:
            return pc.ascii_split_whitespace(texts)
        texts = pc.replace_substring(texts, "\n", f" {_BREAK} {_OPEN}")
        return pc.split_pattern(pc.binary_join_element_wise(_MARK, texts, _NONE), " ")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of all texts; a null text has no ids."""
        texts = texts.cast(pa.large_string()).fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        counts, ids, first = [], [], 0
        while first < len(texts):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + _CHUNK, "right")))
            count, some = self._encode(texts[first:last])
            counts.append(count)
            ids.append(some)
            first = last
        offsets = np.zeros(len(texts) + 1, np.int64)
        np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts]), out=offsets[1:])
        return offsets, np.concatenate([np.zeros(0, "<u4"), *ids])

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        odd = pc.match_substring_regex(texts, self.whole_only).to_numpy(zero_copy_only=False)
        words = self._words(pc.if_else(pa.array(odd), _NONE, texts))
        distinct = words.flatten().dictionary_encode()
        if len(self.letters) + len(self.marks) + len(self.others) > self.most_words:
            for known in (self.letters, self.marks, self.others):
                known.clear()
        known, learn = self.letters, self._learn
        raw = [known[w] if w in known else learn(w) for w in distinct.dictionary.to_numpy(zero_copy_only=False).tolist()]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw)) // 4
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        table = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(raw), "<u4")))
        ids = table.take(distinct.indices).flatten().to_numpy()
        at = np.concatenate(([0], np.cumsum(lengths[distinct.indices.to_numpy()])))
        starts = at[words.offsets.to_numpy() - words.offsets[0].as_py()]
        counts = np.diff(starts)
        if odd.any():
            parts = np.split(ids, starts[1:-1])
            for i in np.flatnonzero(odd):
                parts[i] = np.array(self.whole(texts[int(i)].as_py()), "<u4")
                counts[i] = len(parts[i])
            ids = np.concatenate(parts)
        return counts, ids


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that its words serve later tasks too."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
