"""Tokenized documents and the positional postings table (the index).

The postings job explodes every field into (term, position) rows and
aggregates them per (term, search_id, field): each output row holds the
positions of one term in one field of one document, never all documents of
a term, so a very common term is spread over many rows and partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..sources.schema import SEARCH_FIELDS
from ..sources.tables import spread


def tokenize(docs: DataFrame, fields=SEARCH_FIELDS, keep_text: bool = False) -> DataFrame:
    """``search_id`` and one folded token array ``<field>_tokens`` per field.

    With ``keep_text`` the original columns stay too; such a stored table
    can be passed to ``search(..., tokenized=True)``, which then matches on
    the stored tokens instead of tokenizing on every query.
    """
    keep = docs.columns if keep_text else ["search_id"]
    return spread(docs).select(*keep, *[tokens(F.col(f)).alias(f"{f}_tokens") for f in fields])


def token_rows(docs: DataFrame, fields=SEARCH_FIELDS) -> DataFrame:
    """One row per token occurrence: ``term, search_id, field, pos``.

    All fields are tokenized in one pass over the documents.
    """
    per_field = F.array(*[F.struct(F.lit(f).alias("field"), tokens(F.col(f)).alias("toks")) for f in fields])
    fields_rows = docs.select("search_id", F.inline(per_field))
    return fields_rows.select(
        "search_id", "field", F.posexplode("toks").alias("pos", "term")
    ).select("term", "search_id", "field", "pos")


def postings(docs: DataFrame) -> DataFrame:
    """``term, search_id, field, positions`` (ascending, 0-based), sorted."""
    return sorted_postings(document_postings(docs))


def sorted_postings(rows: DataFrame) -> DataFrame:
    """Postings in the order they are written in.

    The global sort range-partitions on (term, search_id, field): a very
    common term spans several partitions, and written files cover narrow
    term ranges.
    """
    return rows.orderBy("term", "search_id", "field")


def document_postings(docs: DataFrame) -> DataFrame:
    """The postings rows of ``docs`` in any order.

    Each document is tokenized by one task, so the partial aggregate before
    the shuffle already holds complete position lists; the shuffle carries
    postings rows, not token rows.
    """
    rows = token_rows(spread(docs))
    return rows.groupBy("term", "search_id", "field").agg(
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions")
    )
