"""Highlighted excerpts of the body around search hits.

The body is cut into pieces, each one token with the separator text in front
of it, so the excerpt can be rebuilt with the original case and punctuation.
Folded tokens (the same ones the matchers see) locate the hits.

Window rule: every hit at position p proposes the start
``s = max(0, min(p, n - width))``; the chosen window covers tokens
``s .. min(s + width - 1, n - 1)`` and has the most distinct phrases fully
inside it, then the most hits, then the smallest start. Without a hit in
the body the window starts at 0. Runs of consecutive hit tokens are wrapped
in ``[`` ``]``, and ``...`` marks a cut at either end.

Everything is a built-in higher-order expression, so it runs in the JVM; it
is meant for the rows a query returns, not for whole corpora.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import cached_column
from .text import LEADING_SEPARATOR, PIECE_PATTERN, tokens


def _hit_struct(n: int, j: int):
    return lambda p: F.struct(p.alias("p"), F.lit(n).alias("len"), F.lit(j).alias("ph"))


def _hits(toks: Column, phrases: Sequence) -> Column:
    """Array of struct(p, len, ph) for every occurrence of every phrase, by position."""
    parts = []
    for j, ph in enumerate(phrases):
        n = len(ph.toks)
        parts.append(F.transform(ph.starts(toks), _hit_struct(n, j)))
    if not parts:
        return F.array().cast("array<struct<p:int,len:int,ph:int>>")
    return F.array_sort(F.flatten(F.array(*parts)))


def snippet(body: Column | str, phrases: Sequence, width: int = 32) -> Column:
    """Excerpt of up to ``width`` body tokens around the hits of ``phrases``.

    ``phrases`` are :class:`feedscope.operators.match.Phrase` objects (see
    ``Match.hit_phrases``). NULL or empty bodies give ``''``. With the body
    given as a column name the expression is built once and reused.
    """
    if isinstance(body, str):
        return cached_column(_snippet_of_name, body, tuple(phrases), width)
    return _snippet(body, phrases, width)


def _snippet_of_name(name: str, phrases: tuple, width: int) -> Column:
    return _snippet(F.col(name), phrases, width)


def _snippet(body: Column, phrases: Sequence, width: int) -> Column:
    toks = tokens(body)
    pieces = F.coalesce(
        F.regexp_extract_all(body, F.lit(PIECE_PATTERN), 0), F.array().cast("array<string>")
    )
    # Bind each derived array to a lambda variable so that it is computed
    # once per row: first the tokens and pieces, then the hits over them.
    packed = F.array(F.struct(toks.alias("t"), pieces.alias("pc")))

    def bind_hits(r: Column) -> Column:
        return F.get(
            F.transform(
                F.array(F.struct(r["t"].alias("t"), r["pc"].alias("pc"), _hits(r["t"], phrases).alias("h"))),
                build,
            ),
            0,
        )

    def build(r: Column) -> Column:
        t, pc, h = r["t"], r["pc"], r["h"]
        n = F.size(t)

        # A window holds at most this many hits, so those inside the one that a
        # hit proposes are among its neighbours in the sorted array.
        most = width * max(len(phrases), 1)

        def inside(s: Column):
            return lambda x: (x["p"] >= s) & (x["p"] + x["len"] - 1 <= s + (width - 1))

        def score(x: Column, i: Column) -> Column:
            around = F.slice(h, F.greatest(F.lit(1), i + 1 - most), F.lit(2 * most))
            s = F.greatest(F.lit(0), F.least(x["p"], n - width))
            held = F.transform(F.array(F.filter(around, inside(s))), lambda f: F.struct(
                (-F.size(F.array_distinct(F.transform(f, lambda y: y["ph"])))).alias("a"),
                (-F.size(f)).alias("b"),
                s.alias("s"),
            ))
            return F.get(held, 0)

        scored = F.transform(h, score)
        start = F.when(F.size(h) > 0, F.array_min(scored)["s"]).otherwise(F.lit(0))
        # Bind the chosen start once more so that scoring runs once per row.
        return F.get(F.transform(F.array(start), lambda s: render(pc, h, n, s)), 0)

    def render(pc: Column, h: Column, n: Column, s: Column) -> Column:
        e = F.least(s + (width - 1), n - 1)
        shown = F.filter(h, lambda x: (x["p"] <= e) & (x["p"] + x["len"] > s))
        # Bound to a lambda variable, so that the hits are filtered once.
        return F.get(F.transform(F.array(shown), lambda hits: excerpt(pc, hits, n, s, e)), 0)

    def excerpt(pc: Column, h: Column, n: Column, s: Column, e: Column) -> Column:
        def is_hit(i: Column) -> Column:
            return F.exists(h, lambda x: (i >= x["p"]) & (i < x["p"] + x["len"]))

        def piece(i: Column) -> Column:
            raw = F.get(pc, i)
            sep = F.regexp_extract(raw, "(" + LEADING_SEPARATOR + ")", 1)
            word = F.substring(raw, F.length(sep) + 1, 1 << 30)
            hit = is_hit(i)
            opens = hit & ((i == s) | ~is_hit(i - 1))
            closes = hit & ((i == e) | ~is_hit(i + 1))
            return F.concat(
                F.when(i == s, F.lit("")).otherwise(sep),
                F.when(opens, F.lit("[")).otherwise(F.lit("")),
                word,
                F.when(closes, F.lit("]")).otherwise(F.lit("")),
            )

        text = F.array_join(F.transform(F.sequence(s, e), piece), "")
        return F.when(n == 0, F.lit("")).otherwise(
            F.concat(
                F.when(s > 0, F.lit("...")).otherwise(F.lit("")),
                text,
                F.when(e < n - 1, F.lit("...")).otherwise(F.lit("")),
            )
        )

    return F.get(F.transform(packed, bind_hits), 0)
