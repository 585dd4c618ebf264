"""Tokenizer shared by the scan matchers, the postings job and snippets.

A token is a maximal run of characters whose Unicode general category is a
letter, a number or private use; everything else separates. Tokens are
case-folded and Latin letters lose their diacritics (é to e, ñ to n), while
ß, ø, ligatures, full-width letters and non-Latin scripts keep their form.
There is no stemming and no stop list.

The same rules exist twice: as Spark column expressions for the data (JVM
side, inside whole-stage codegen) and in Python for the handful of words a
user searches for.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of one token, as a Java (Spark) and a Python `regex` pattern.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{Co}]+"
# One token together with the separator text in front of it.
PIECE_PATTERN = r"[^\p{L}\p{N}\p{Co}]*[\p{L}\p{N}\p{Co}]+"
# The separator text in front of a token.
LEADING_SEPARATOR = r"^[^\p{L}\p{N}\p{Co}]*"

_TOKEN_RE = regex.compile(TOKEN_PATTERN)


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Pairs (accented Latin letter, base letter) as two aligned strings.

    Derived from Unicode: every LATIN letter whose canonical decomposition is
    an ASCII letter followed only by combining marks maps to that letter.
    Letters without such a decomposition (ß, ø, ł, ligatures) are absent.
    """
    src, dst = [], []
    for cp in range(0x80, 0x3000):
        ch = chr(cp)
        if not any(kind in unicodedata.name(ch, "") for kind in ("LATIN", "ANGSTROM")):
            continue
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if marks and base.isascii() and base.isalpha() and all(
            unicodedata.category(m) == "Mn" for m in marks
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


# Text between tokens.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}\p{Co}]+"


def fold(col: Column) -> Column:
    """Remove Latin diacritics, then lower-case (one character to one).

    Pure-ASCII values (byte length equal to character length) skip the
    accent table, which is the costlier half of folding.
    """
    src, dst = accent_table()
    ascii_only = F.octet_length(col) == F.length(col)
    return F.lower(F.when(ascii_only, col).otherwise(F.translate(col, src, dst)))


def tokens(col: Column) -> Column:
    """Folded tokens of a text column; NULL or empty text gives ``[]``.

    Splitting on separator runs (dropping the empty strings at the ends)
    yields exactly the maximal token runs, and is cheaper than extracting
    every match of the token pattern.
    """
    # Capital sigma becomes another letter at the end of a word, so where it
    # occurs, each token is lower-cased on its own.
    src, dst = accent_table()
    apart = F.transform(F.split(F.translate(col, src, dst), SEPARATOR_PATTERN), F.lower)
    found = F.when(F.contains(col, F.lit("\u03a3")), apart).otherwise(F.split(fold(col), SEPARATOR_PATTERN))
    return F.coalesce(
        F.array_remove(found, ""),
        F.array().cast("array<string>"),
    )


def padded(toks: Column) -> Column:
    """Tokens joined by single spaces with a space at both ends.

    Tokens never contain spaces, so a phrase ``a b`` occurs at consecutive
    positions exactly when ``' a b '`` is a substring of this string.
    """
    return F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" "))


def fold_text(text: str) -> str:
    """Python twin of :func:`fold` for search words."""
    src, dst = accent_table()
    return text.translate(str.maketrans(src, dst)).lower()


def tokenize_text(text: str | None) -> list[str]:
    """Python twin of :func:`tokens` for search words."""
    if not text:
        return []
    src, dst = accent_table()
    return [token.lower() for token in _TOKEN_RE.findall(text.translate(str.maketrans(src, dst)))]
