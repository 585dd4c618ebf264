"""Find secrets in whole texts: known forms, and strings that look random.

Three patterns find assignments to secret-sounding names, access keys and long
hexadecimal strings. A battery of randomness tests adds other strings of 20 or more
characters. Per string, the smallest encoding that holds its characters is
inferred (decimal, hexadecimal, letters of one case, base 32, 36, 62 or 64), and three tests ask
whether it can be uniform draws from that alphabet: chi-squared on the
characters, the number of runs of one character class, and the correlation of
neighbours. A string passes when none of them rejects it.

Ordinary words rarely change between letters, capitals and digits, and use some
letters far more than others. The chance that a word of the same length changes
class as often as the string did, or has letters as even, is divided by the
p-value of the three tests: the less random a string looks, the more it must differ
from words. The Benjamini-Hochberg rule picks strings by the result so that at
most a hundredth of a text's picks are expected to be words. Long strings have
more to show, so each string's share of that allowance follows its length.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = [
    _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/-_",
]
_SETS = [frozenset(e) for e in ENCODINGS]

REJECT = 0.001
FALSE_SHARE = 0.01
WORD_CHANGE = 0.06
#: Letters a to z in a thousand of English, German, French and Spanish prose, rounded.
_LETTERS = (85, 15, 32, 45, 145, 15, 18, 35, 70, 4, 7, 45, 28, 75, 62, 24, 7, 66, 72, 72, 45, 13, 11, 3, 9, 6)
_PROSE = {c: math.log(26 * n / sum(_LETTERS)) for abc in (_LOWER, _UPPER) for c, n in zip(abc, _LETTERS)}


def _class(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> tuple[float, float, float]:
    """p-values of the three tests against uniform draws from the inferred alphabet."""
    held = set(text)
    alphabet = next(e for e, s in zip(ENCODINGS, _SETS) if held <= s)
    n, k = len(text), len(alphabet)
    # Chi-squared, turned into a normal score by the cube root rule.
    chi = sum(c * c for c in Counter(text).values()) * k / n - n
    spread = 2 / (9 * (k - 1))
    uniform = 0.5 * math.erfc(((max(chi, 0) / (k - 1)) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    shares = [c / k for c in Counter(map(_class, alphabet)).values()]
    change = 1 - sum(s * s for s in shares)
    changes = sum(_class(a) != _class(b) for a, b in zip(text, text[1:]))
    runs = _two_sided((changes - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change))) if change else 1.0
    codes = [alphabet.index(c) for c in text]
    mean = sum(codes) / n
    variance = sum((c - mean) ** 2 for c in codes)
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / variance if variance else 1.0
    return uniform, runs, _two_sided(serial * math.sqrt(n))


def word_chance(text: str) -> float:
    """Bound on the chance that a word changes class as often or has letters as even."""
    return min(1.0, 2 * min(class_chance(text), letter_chance(text)))


def letter_chance(text: str) -> float:
    """Bound on the chance that a word's letters fit even draws as much better than
    prose (Markov's, for the ratio of the two likelihoods)."""
    return math.exp(min(0.0, sum(_PROSE.get(c, 0.0) for c in text)))


def class_chance(text: str) -> float:
    """Bound on the chance that a word as long as text changes character class
    as often (Chernoff's, which is quick for strings of any length)."""
    n = len(text) - 1
    rate = sum(_class(a) != _class(b) for a, b in zip(text, text[1:])) / n
    if rate <= WORD_CHANGE:
        return 1.0
    gain = rate * math.log(rate / WORD_CHANGE)
    if rate < 1:
        gain += (1 - rate) * math.log((1 - rate) / (1 - WORD_CHANGE))
    return math.exp(-n * gain)


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans of the long strings in a text that pass as random."""
    found = []
    for match in _LONG.finditer(text):
        found.append((word_chance(match[0]), match.span(), match[0]))
    if not found:
        return []
    mean = sum(len(word) for _, _, word in found) / len(found)
    weighted = []
    for chance, span, word in found:
        chance *= mean / len(word)
        # Above the allowance, no test can bring a string back.
        if chance <= FALSE_SHARE:
            least = min(randomness(word))
            if least >= REJECT:
                weighted.append((chance / min(1.0, 3 * least), span))
    weighted.sort()
    last = max((i for i, w in enumerate(weighted, 1) if w[0] <= FALSE_SHARE * i / len(found)), default=0)
    return [span for _, span in weighted[:last]]


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, kind by its place in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    covered = sorted((a, b) for a, _, b in spans)
    spans += [(a, 3, b) for a, b in random_strings(text) if not any(x < b and a < y for x, y in covered)]
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[tuple] = []
        for text in batch.column("text").to_pylist():
            spans = find_spans(text or "")
            shown = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
            base = ",".join(s for s, (_, kind, _) in zip(shown, spans) if kind < 3)
            counts = Counter(kind for _, kind, _ in spans)
            rows.append((*(counts[k] for k in range(4)), hashlib.sha256(base.encode()).hexdigest(), ",".join(shown)))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["doc_id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"],
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each document (doc_id, text), one row per row.

    Returns doc_id, the number of spans of each kind, base_sha256 (over the
    spans of the three patterns) and spans: ``kind:start:end`` in code points,
    end exclusive, by start. A null text holds none.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string",
    )
