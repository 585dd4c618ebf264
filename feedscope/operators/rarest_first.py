"""Start a search with the rarest word that every hit must hold.

A dictionary tells in how many documents each word stands. Of the words that a match
tree requires, the rarest one selects blocks of search ids, and the index is read for
these blocks only: in a search for a rare and a common word, the rows of the common
one are dropped as they are read, before any shuffle.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bitmaps import block_of, holds
from .match import And, Match, Near, Not, Phrase
from .newest_first import TimedPostings

#: Blocks up to this number (about 12 bytes each) are sent to every executor.
BROADCAST_BLOCKS = 1_000_000


def required_words(match: Match) -> list[Phrase]:
    """Words and prefixes without which no document matches, each once."""
    if isinstance(match, Phrase):
        last = len(match.toks) - 1
        found = [Phrase((t,), prefix=match.prefix and i == last, fields=match.fields) for i, t in enumerate(match.toks)]
    elif isinstance(match, Near):
        found = [w for p in match.phrases for w in required_words(replace(p, fields=match.fields))]
    elif isinstance(match, And):
        found = [w for op in match.ops for w in required_words(op)]
    else:
        found = required_words(match.keep) if isinstance(match, Not) else []
    return list(dict.fromkeys(w for w in found if w.fields))


def document_counts(terms: DataFrame, words: list[Phrase]) -> list[int]:
    """For each word or prefix, the documents of its terms by the dictionary; one
    that stands in several fields, or has several terms, may count a document repeatedly."""
    counts = [F.sum(F.when(holds(w), F.col("documents"))) for w in words]
    return [n or 0 for n in terms.where(reduce(Column.__or__, map(holds, words))).agg(*counts).first()]


def rarest_first(timed: TimedPostings, match: Match) -> TimedPostings:
    """``timed`` without the blocks in which ``match`` can select nothing."""
    words = required_words(match)
    if not words or [match] == words:
        return timed
    count, rarest = min(zip(document_counts(timed.terms, words), words), key=lambda x: x[0])
    blocks = timed.bits.where(holds(rarest)).select("part", "block").distinct()
    if count <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    rows = timed.rows.withColumn("block", block_of()).join(blocks, ["part", "block"], "left_semi")
    bits = timed.bits.join(blocks, ["part", "block"], "left_semi")
    return replace(timed, rows=rows.select(*timed.rows.columns), bits=bits.select(*timed.bits.columns))
