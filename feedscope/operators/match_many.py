"""Many searches over one postings table at once.

The searches are rows, not plans. Their distinct words are joined to the
postings once, whatever the number of searches, which gives the documents of
each distinct phrase. A document that holds any phrase of a search is then
decided by running the search's program over the phrases found in it. No other
document can match, because a search has no part that only excludes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .match import Phrase
from .query_text import AND, NOT, OR


def phrase_text(phrase: Phrase) -> str:
    """A phrase as a text that names it: words between spaces, ``*`` at the end for a prefix."""
    return " ".join(phrase.toks) + "*" * phrase.prefix


def _wanted_terms(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """``phrase, place, size, term`` for every term that can stand at a place of a phrase."""
    words = F.split(F.rtrim("phrase", F.lit("*")), " ")
    places = phrases.select("phrase", F.size(words).alias("size"), F.posexplode(words).alias("place", "word"))
    begins = F.col("phrase").endswith("*") & (F.col("place") == F.col("size") - 1)
    exact = places.where(~begins).withColumnRenamed("word", "term")
    # Every term meets the asked prefixes under its own beginnings.
    terms = postings.select("term").distinct()
    starts = F.explode(F.sequence(F.lit(1), F.char_length("term")))
    terms = terms.select("term", starts.alias("_letters")).select("term", F.left("term", "_letters").alias("word"))
    longer = places.where(begins).join(terms, "word").drop("word")
    return exact.unionByName(longer)


def _consecutive(parts: Column, size: Column) -> Column:
    """True if some start has a term for every place; ``parts`` holds per term its place and the starts it allows."""

    def starts(place: Column) -> Column:
        return F.flatten(F.transform(F.filter(parts, lambda p: p["place"] == place), lambda p: p["starts"]))

    common = F.aggregate(F.sequence(F.lit(1), size - 1), starts(F.lit(0)), lambda s, i: F.array_intersect(s, starts(i)))
    return F.size(common) > 0


def phrase_hits(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct ``phrase, search_id``: the documents in which each row of ``phrases`` occurs."""
    found = postings.join(_wanted_terms(phrases.where("phrase NOT IN ('', '*')").distinct(), postings), "term")
    single = found.where("size = 1").select("phrase", "search_id")
    place = F.col("place")
    starts = F.filter(F.transform("positions", lambda p: p - place), lambda p: p >= 0)
    parts = F.collect_list(F.struct("place", starts.alias("starts"))).alias("parts")
    several = found.where("size > 1").groupBy("phrase", "search_id", "field", "size").agg(parts)
    several = several.where(_consecutive(F.col("parts"), F.col("size"))).select("phrase", "search_id")
    return single.union(several).distinct()


def _holds(program: Column, found: Column) -> Column:
    """Run a program (see :mod:`feedscope.operators.query_text`) over the numbers of the phrases found."""

    def step(stack: Column, op: Column) -> Column:
        right, left = F.element_at(stack, -1), F.element_at(stack, -2)
        joined = F.when(op == AND, left & right).when(op == OR, left | right).when(op == NOT, left & ~right)
        rest = F.slice(stack, 1, F.size(stack) - 2)
        return F.when(op >= 0, F.concat(stack, F.array(F.array_contains(found, op)))).otherwise(
            F.concat(rest, F.array(joined))
        )

    return F.element_at(F.aggregate(program, F.array().cast("array<boolean>"), step), -1)


def matching_docs(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """``search, search_id`` of every document that a search selects.

    ``searches`` holds one row per distinct ``search`` with its ``phrases`` (see
    :func:`phrase_text`) and its ``program``.
    """
    asked = searches.select("search", F.posexplode("phrases").alias("number", "phrase"))
    found = phrase_hits(postings, asked.select("phrase")).join(asked, "phrase")
    found = found.groupBy("search", "search_id").agg(F.collect_set("number").alias("found"))
    decided = found.join(searches.select("search", "program"), "search")
    return decided.where(_holds(F.col("program"), F.col("found"))).select("search", "search_id")
