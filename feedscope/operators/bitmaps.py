"""And, or and not of searches as bit operations on blocks of search ids.

64 consecutive search ids form a block, and the documents that a word or phrase
selects there are the bits of one number. All leaves of a match tree meet in one
aggregation by block, and the tree is then decided by ``&``, ``|`` and ``~`` for
64 documents at a time. Lists of ids are never joined, and a common word costs
one row for up to 64 documents. The bits of single words can be stored once with
:func:`term_bits`; others are taken from the postings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .match import And, Match, Not, Or, Phrase


def block_of(search_id: str = "search_id") -> Column:
    return F.shiftright(search_id, 6).alias("block")


def _bit(search_id: str = "search_id") -> Column:
    # The shift uses the lowest six bits of the id.
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(search_id).bitwiseAND(63).cast("int"))


def term_bits(postings: DataFrame, *keep: str) -> DataFrame:
    """``term, field, block, bits`` for every term, apart for each value of the columns ``keep``.

    Write it sorted by term, so that a lookup skips most of it.
    """
    return postings.groupBy(*keep, "term", "field", block_of()).agg(F.bit_or(_bit()).alias("bits"))


def _leaves(match: Match) -> list[Match]:
    """Distinct subtrees that are no and, or or not."""
    if isinstance(match, (And, Or)):
        return list(dict.fromkeys(leaf for op in match.ops for leaf in _leaves(op)))
    if isinstance(match, Not):
        return list(dict.fromkeys([*_leaves(match.keep), *_leaves(match.drop)]))
    return [match]


def _is_word(leaf: Match) -> bool:
    return isinstance(leaf, Phrase) and len(leaf.toks) == 1 and not leaf.initial


def holds(leaf: Phrase) -> Column:
    """Whether a row of an index belongs to a single word or prefix."""
    word = leaf.toks[0]
    same = F.col("term").startswith(word) if leaf.prefix else F.col("term") == word
    return same & F.col("field").isin(list(leaf.fields))


def term_counts(bits: DataFrame) -> DataFrame:
    """``term, field, documents``: the dictionary of the terms in stored bits, sorted by term."""
    return bits.groupBy("term", "field").agg(F.sum(F.bit_count("bits")).alias("documents")).orderBy("term", "field")


def _word_bits(words: list[tuple[int, Phrase]], bits: DataFrame) -> DataFrame:
    """``block, leaf, bits`` of single words and prefixes, in one pass over the stored bits."""
    read = bits.where(reduce(Column.__or__, [holds(leaf) for _, leaf in words]))
    numbers = F.array_compact(F.array(*[F.when(holds(leaf), F.lit(i)) for i, leaf in words]))
    return read.select("block", F.explode(numbers).alias("leaf"), "bits")


def _decide(match: Match, found: dict[Match, Column]) -> Column:
    if isinstance(match, (And, Or)):
        join = Column.bitwiseAND if isinstance(match, And) else Column.bitwiseOR
        return reduce(join, [_decide(op, found) for op in match.ops])
    if isinstance(match, Not):
        return _decide(match.keep, found).bitwiseAND(F.bitwise_not(_decide(match.drop, found)))
    return found[match]


def ids_by_bits(postings: DataFrame, match: Match, bits: DataFrame | None = None) -> DataFrame:
    """The ``search_id`` values that ``match`` selects, each once.

    ``bits`` is the stored result of :func:`term_bits` over the same postings.
    """
    leaves = _leaves(match)
    words = [(i, leaf) for i, leaf in enumerate(leaves) if bits is not None and _is_word(leaf) and leaf.fields]
    parts = [_word_bits(words, bits)] if words else []
    for i, leaf in enumerate(leaves):
        if (i, leaf) not in words:
            parts.append(leaf.ids(postings).select(block_of(), F.lit(i).alias("leaf"), _bit().alias("bits")))
    columns = {leaf: F.coalesce(F.col(f"b{i}"), F.lit(0)) for i, leaf in enumerate(leaves)}
    blocks = reduce(DataFrame.union, parts).groupBy("block").agg(
        *[F.bit_or(F.when(F.col("leaf") == i, F.col("bits"))).alias(f"b{i}") for i in range(len(leaves))]
    )
    chosen = blocks.select("block", _decide(match, columns).alias("bits")).where("bits != 0")
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit("bits", place) == 1)
    return chosen.select(F.explode(F.transform(places, lambda place: F.shiftleft("block", 6) + place)).alias("search_id"))
