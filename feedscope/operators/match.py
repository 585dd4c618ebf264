"""Full-text matchers, each with a scan form and an index form.

A match is a small tree built in Python:

    any_of(term("thin"), all_of(term("thing"), term("then")))
    but_not(term("python"), in_fields(term("django"), exclude=["body"]))

The **scan form** (:meth:`Match.predicate`) is a Column predicate over the
token arrays of each field, evaluated while reading the search documents.
The **index form** (:meth:`Match.ids`) answers the same question from a
positional postings table (term, search_id, field, positions): leaves read
only the postings rows of their terms (a pushed-down filter on a table
sorted by term), AND, OR and NOT are bit operations on blocks of ids
(see :mod:`feedscope.operators.bitmaps`), and phrases and proximity are checked on the position arrays of one
document field at a time. Both forms select the same search_ids.

Semantics: a leaf may match in any of its fields (title, author, feed, body
by default); operands of AND may match in different fields, NOT excludes a
document when its operand matches in any field, phrases and NEAR never span
fields, and a NULL field has no tokens.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cached_column
from ..functions.text import padded, tokenize_text, tokens
from ..sources.schema import SEARCH_FIELDS
from ..sources.tables import spread


def _empty_ints() -> Column:
    return F.array().cast("array<int>")


def _or(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def _and(cols: Iterable[Column]) -> Column:
    cols = list(cols)
    return reduce(lambda a, b: a & b, cols) if cols else F.lit(True)


def _check_fields(fields: Iterable[str]) -> tuple[str, ...]:
    chosen = tuple(f for f in SEARCH_FIELDS if f in set(fields))
    unknown = set(fields) - set(SEARCH_FIELDS)
    if unknown:
        raise ValueError(f"unknown fields {sorted(unknown)}; use {SEARCH_FIELDS}")
    return chosen


class Match:
    """Base class of match trees."""

    def predicate(self, toks: Mapping[str, Column]) -> Column:
        """Scan form: a boolean Column over one token array per field."""
        raise NotImplementedError

    def ids(self, postings: DataFrame) -> DataFrame:
        """Index form: distinct ``search_id`` values selected from postings."""
        raise NotImplementedError

    def fields_used(self) -> set[str]:
        raise NotImplementedError

    def restrict(self, fields: tuple[str, ...]) -> "Match":
        raise NotImplementedError

    def hit_phrases(self) -> list["Phrase"]:
        """Phrases whose body occurrences count as hits for snippets."""
        raise NotImplementedError


@dataclass(frozen=True)
class Phrase(Match):
    """Consecutive tokens in one field.

    ``prefix``: the last token only has to start with the last word.
    ``initial``: the phrase must start at the field's first token.
    """

    toks: tuple[str, ...]
    prefix: bool = False
    initial: bool = False
    fields: tuple[str, ...] = SEARCH_FIELDS

    # -- scan form -------------------------------------------------------
    def field_predicate(self, t: Column) -> Column:
        if not self.toks:
            return F.lit(False)
        text = " " + " ".join(self.toks) + ("" if self.prefix else " ")
        if self.initial:
            return padded(t).startswith(text)
        if len(self.toks) == 1 and not self.prefix:
            return F.array_contains(t, self.toks[0])
        if len(self.toks) == 1:
            word = self.toks[0]
            return F.exists(t, lambda x: x.startswith(word))
        return padded(t).contains(text)

    def starts(self, t: Column) -> Column:
        """Ascending 0-based start positions of the phrase in a token array."""
        if not self.toks:
            return _empty_ints()
        n = len(self.toks)

        def at(i: Column) -> Column:
            conds = []
            for k, word in enumerate(self.toks):
                tok = F.get(t, i + k)
                last_prefix = self.prefix and k == n - 1
                conds.append(tok.startswith(word) if last_prefix else tok == word)
            return F.coalesce(_and(conds), F.lit(False))

        if self.initial:
            return F.when(at(F.lit(0)), F.array(F.lit(0))).otherwise(_empty_ints())
        # Walk the tokens once with their index; positions that do not start
        # the phrase become NULL and are dropped.
        return F.array_compact(F.transform(t, lambda x, i: F.when(at(i), i)))

    def predicate(self, toks: Mapping[str, Column]) -> Column:
        return _or(self.field_predicate(toks[f]) for f in self.fields)

    # -- index form ------------------------------------------------------
    def _term_rows(self, postings: DataFrame, k: int) -> DataFrame:
        word = self.toks[k]
        rows = postings.where(F.col("field").isin(list(self.fields)))
        if self.prefix and k == len(self.toks) - 1:
            # Several terms share the prefix: merge their positions per
            # document field (bounded by the field's length).
            return (
                rows.where(F.col("term").startswith(word))
                .groupBy("search_id", "field")
                .agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias(f"p{k}"))
            )
        return rows.where(F.col("term") == word).select(
            "search_id", "field", F.col("positions").alias(f"p{k}")
        )

    def occurrences(self, postings: DataFrame) -> DataFrame:
        """(search_id, field, starts) for every field holding the phrase."""
        if not self.toks or not self.fields:
            return postings.where(F.lit(False)).select(
                "search_id", "field", _empty_ints().alias("starts")
            )
        parts = [self._term_rows(postings, k) for k in range(len(self.toks))]
        joined = reduce(lambda a, b: a.join(b, ["search_id", "field"]), parts)
        # A start of the phrase has each word at its distance from it.
        shifted = [F.transform(f"p{k}", _minus(k)) for k in range(1, len(self.toks))]
        starts = reduce(F.array_intersect, shifted, F.col("p0"))
        if self.initial:
            starts = F.when(F.array_contains(starts, 0), F.array(F.lit(0))).otherwise(_empty_ints())
        return joined.select("search_id", "field", starts.alias("starts")).where(
            F.size("starts") > 0
        )

    def ids(self, postings: DataFrame) -> DataFrame:
        if not self.toks or not self.fields:
            return postings.where(F.lit(False)).select("search_id")
        if len(self.toks) == 1 and not self.initial:
            word = self.toks[0]
            cond = F.col("term").startswith(word) if self.prefix else F.col("term") == word
            rows = postings.where(cond & F.col("field").isin(list(self.fields)))
            return rows.select("search_id").distinct()
        return self.occurrences(postings).select("search_id").distinct()

    def fields_used(self) -> set[str]:
        return set(self.fields) if self.toks else set()

    def restrict(self, fields: tuple[str, ...]) -> "Phrase":
        return replace(self, fields=tuple(f for f in self.fields if f in fields))

    def hit_phrases(self) -> list["Phrase"]:
        return [self] if self.toks and "body" in self.fields else []


def _near_ok(starts: list[Column], lengths: list[int], distance: int) -> Column:
    """Occurrence arrays of phrases in one field satisfy the distance.

    Take the occurrence that starts first (start s, length n). The others
    must start no earlier than s and at most ``distance`` tokens after its
    end, i.e. at a position in [s, s + n + distance].

    One sweep over all occurrences, last start first, remembers the nearest
    following start of each phrase. Of equal starts the longest comes last, so
    that it sees the others and reaches furthest.
    """
    far = (1 << 31) - 1
    places = F.flatten(F.array(*[F.transform(s, _place(n, i)) for i, (s, n) in enumerate(zip(starts, lengths))]))
    begin = F.struct(F.lit(False).alias("ok"), F.array(*[F.lit(far)] * len(starts)).alias("next"))

    def step(seen: Column, place: Column) -> Column:
        start = -place["back"]
        following = F.transform(seen["next"], lambda x, i: F.when(i == place["phrase"], start).otherwise(x))
        # Bound once, as both the test and the next step use it.
        both = F.transform(F.array(following), lambda f: F.struct(
            (seen["ok"] | (F.array_max(f) <= start + place["length"] + distance)).alias("ok"), f.alias("next")
        ))
        return F.get(both, 0)

    found = F.aggregate(F.array_sort(places), begin, step, lambda seen: seen["ok"])
    return F.coalesce(found, F.lit(False))


def _place(length: int, phrase: int):
    return lambda s: F.struct((-s).alias("back"), F.lit(length).alias("length"), F.lit(phrase).alias("phrase"))


def _minus(k: int):
    return lambda p: p - k


@dataclass(frozen=True)
class Near(Match):
    """Several phrases close together in one field (any order)."""

    phrases: tuple[Phrase, ...]
    distance: int = 10
    fields: tuple[str, ...] = SEARCH_FIELDS

    def _live(self) -> bool:
        return bool(self.phrases) and all(p.toks for p in self.phrases)

    def _field_predicate(self, t: Column) -> Column:
        quick = _and(p.field_predicate(t) for p in self.phrases)
        lengths = [len(p.toks) for p in self.phrases]
        names = [f"s{i}" for i in range(len(self.phrases))]
        # Bind each phrase's start positions once; inside the nested checks
        # they would otherwise be recomputed for every outer occurrence.
        packed = F.array(F.struct(*[p.starts(t).alias(n) for p, n in zip(self.phrases, names)]))
        close = F.exists(packed, lambda r: _near_ok([r[n] for n in names], lengths, self.distance))
        return quick & close

    def predicate(self, toks: Mapping[str, Column]) -> Column:
        if not self._live():
            return F.lit(False)
        return _or(self._field_predicate(toks[f]) for f in self.fields)

    def ids(self, postings: DataFrame) -> DataFrame:
        if not self._live() or not self.fields:
            return postings.where(F.lit(False)).select("search_id")
        occ = [
            replace(p, fields=self.fields).occurrences(postings).withColumnRenamed("starts", f"s{i}")
            for i, p in enumerate(self.phrases)
        ]
        joined = reduce(lambda a, b: a.join(b, ["search_id", "field"]), occ)
        ok = _near_ok(
            [F.col(f"s{i}") for i in range(len(self.phrases))],
            [len(p.toks) for p in self.phrases],
            self.distance,
        )
        return joined.where(ok).select("search_id").distinct()

    def fields_used(self) -> set[str]:
        return set(self.fields) if self._live() else set()

    def restrict(self, fields: tuple[str, ...]) -> "Near":
        return replace(self, fields=tuple(f for f in self.fields if f in fields))

    def hit_phrases(self) -> list[Phrase]:
        if not self._live() or "body" not in self.fields:
            return []
        return [replace(p, fields=("body",)) for p in self.phrases]


@dataclass(frozen=True)
class And(Match):
    ops: tuple[Match, ...]

    def predicate(self, toks):
        return _and(op.predicate(toks) for op in self.ops)

    def ids(self, postings):
        return index_ids(postings, self)

    def fields_used(self):
        return set().union(*(op.fields_used() for op in self.ops))

    def restrict(self, fields):
        return And(tuple(op.restrict(fields) for op in self.ops))

    def hit_phrases(self):
        return list(dict.fromkeys(p for op in self.ops for p in op.hit_phrases()))


@dataclass(frozen=True)
class Or(Match):
    ops: tuple[Match, ...]

    def predicate(self, toks):
        return _or(op.predicate(toks) for op in self.ops)

    def ids(self, postings):
        return index_ids(postings, self)

    def fields_used(self):
        return set().union(*(op.fields_used() for op in self.ops))

    def restrict(self, fields):
        return Or(tuple(op.restrict(fields) for op in self.ops))

    def hit_phrases(self):
        return list(dict.fromkeys(p for op in self.ops for p in op.hit_phrases()))


@dataclass(frozen=True)
class Not(Match):
    keep: Match
    drop: Match

    def predicate(self, toks):
        return self.keep.predicate(toks) & ~self.drop.predicate(toks)

    def ids(self, postings):
        return index_ids(postings, self)

    def fields_used(self):
        return self.keep.fields_used() | self.drop.fields_used()

    def restrict(self, fields):
        return Not(self.keep.restrict(fields), self.drop.restrict(fields))

    def hit_phrases(self):
        return self.keep.hit_phrases()


# -- constructors -----------------------------------------------------------


def _fields(fields: Iterable[str] | None) -> tuple[str, ...]:
    return SEARCH_FIELDS if fields is None else _check_fields(fields)


def term(word: str, fields: Iterable[str] | None = None) -> Phrase:
    """A whole token; a word that tokenizes to several tokens is a phrase."""
    return Phrase(tuple(tokenize_text(word)), fields=_fields(fields))


def phrase(text: str, fields: Iterable[str] | None = None) -> Phrase:
    """Consecutive tokens within one field; punctuation between is ignored."""
    return Phrase(tuple(tokenize_text(text)), fields=_fields(fields))


def prefix(text: str, fields: Iterable[str] | None = None) -> Phrase:
    """``bik*``: a token starting with the last word, after an optional phrase."""
    return Phrase(tuple(tokenize_text(text.rstrip().rstrip("*"))), prefix=True, fields=_fields(fields))


def starts_with(text: str, fields: Iterable[str] | None = None) -> Phrase:
    """``^word``: a phrase starting at the first token of a field."""
    body = text.strip().lstrip("^")
    is_prefix = body.endswith("*")
    return Phrase(
        tuple(tokenize_text(body.rstrip("*"))), prefix=is_prefix, initial=True, fields=_fields(fields)
    )


def near(*texts: str | Phrase, distance: int = 10, fields: Iterable[str] | None = None) -> Near:
    """Phrases within ``distance`` tokens of each other in one field."""
    if len(texts) < 2:
        raise ValueError("near needs at least two phrases")
    if distance < 0:
        raise ValueError("distance must not be negative")
    phrases = tuple(t if isinstance(t, Phrase) else phrase(t) for t in texts)
    return Near(phrases, distance, _fields(fields))


def all_of(*ops: Match) -> And:
    """Every operand matches (operands may match in different fields)."""
    if len(ops) < 2:
        raise ValueError("all_of needs at least two operands")
    return And(tuple(ops))


def any_of(*ops: Match) -> Or:
    """At least one operand matches."""
    if len(ops) < 2:
        raise ValueError("any_of needs at least two operands")
    return Or(tuple(ops))


def but_not(keep: Match, drop: Match) -> Not:
    """``keep`` matches and ``drop`` matches in no field."""
    return Not(keep, drop)


def in_fields(op: Match, fields: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> Match:
    """Evaluate ``op`` as if only the chosen fields (or all but ``exclude``) held text."""
    chosen = _fields(fields)
    if exclude is not None:
        gone = set(_check_fields(exclude))
        chosen = tuple(f for f in chosen if f not in gone)
    return op.restrict(chosen)


# -- evaluation over search documents ----------------------------------------


def token_columns(docs: DataFrame | None, fields: Iterable[str], tokenized: bool = False) -> dict[str, Column]:
    """Token arrays per field: stored ``<field>_tokens`` columns or computed."""
    if tokenized:
        return {f: F.col(f"{f}_tokens") for f in fields}
    return {f: tokens(F.col(f)) for f in fields}


def selects(match: Match, docs: DataFrame, tokenized: bool = False) -> Column:
    """Scan-form predicate over ``docs``, tokenizing each used field once.

    Catalyst would otherwise inline the tokenizer into every place the
    predicate uses a field; wrapping the token arrays in a one-element array
    and testing it with ``exists`` binds them to a lambda variable instead.
    """
    return cached_column(_bound_predicate, match, tokenized)


def _bound_predicate(match: Match, tokenized: bool) -> Column:
    used = [f for f in SEARCH_FIELDS if f in match.fields_used()]
    if not used:
        return F.lit(False)
    cols = token_columns(None, used, tokenized)
    packed = F.array(F.struct(*[cols[f].alias(f) for f in used]))
    return F.coalesce(
        F.exists(packed, lambda r: match.predicate({f: r[f] for f in used})), F.lit(False)
    )


def scan_ids(docs: DataFrame, match: Match, tokenized: bool = False) -> DataFrame:
    """Search ids selected by ``match``, scanning the text (scan form)."""
    return spread(docs).where(selects(match, docs, tokenized)).select("search_id")


def index_ids(postings: DataFrame, match: Match, bits: DataFrame | None = None) -> DataFrame:
    """Search ids selected by ``match``, from a postings table (index form).

    ``bits`` is the stored :func:`feedscope.operators.bitmaps.term_bits` of it, if any.
    """
    from .bitmaps import ids_by_bits

    if bits is None and not isinstance(match, (And, Or, Not)):
        return match.ids(postings)
    return ids_by_bits(postings, match, bits)
