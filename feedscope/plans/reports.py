"""Queries built on search: full content, digests, exports and per-feed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.filters import distinct_articles, live, read_history
from ..operators.match import Match
from ..operators.records import digest_entry
from ..sources.sinks import write_json_lines
from .article_search import matching_articles, numbered, search


def search_with_content(
    articles: DataFrame,
    docs: DataFrame,
    match: Match,
    status: str = "all",
    feed: str | None = None,
    k: int | None = 20,
    postings: DataFrame | None = None,
    store=None,
    pages=None,
    tokenized: bool = False,
) -> DataFrame:
    """Search results plus ``content`` and ``content_source`` of each hit.

    Pages are inflated only for the returned rows. With a page store (see
    :mod:`feedscope.operators.docstore`) only the buckets holding those rows
    are read; otherwise the page column is joined to the hits.
    """
    return search(
        articles, docs, match, status, feed, k, postings,
        tokenized=tokenized, with_content=True, store=store, pages=pages,
    )


def digest(hits: DataFrame, bounded: bool = True) -> DataFrame:
    """One readable text entry per search hit, numbered in result order.

    ``hits`` are rows of :func:`feedscope.plans.search.search` (already in
    result order, newest published first).
    """
    entries = hits.select(
        "article_id",
        digest_entry().alias("entry"),
        F.monotonically_increasing_id().alias("_order"),
    )
    return numbered(entries, [F.col("_order")], "position", bounded).select("position", "article_id", "entry")


def export_json(hits: DataFrame, path: str) -> DataFrame:
    """Write hits as JSON lines (NULLs kept as ``null``) and read them back."""
    write_json_lines(hits, path)
    return hits.sparkSession.read.schema(hits.schema).json(path)


def match_counts_by_feed(
    articles: DataFrame,
    docs: DataFrame,
    match: Match | None,
    postings: DataFrame | None = None,
    tokenized: bool = False,
) -> DataFrame:
    """``feed, matching_articles, matching_unread`` per non-empty feed with a match.

    ``match=None`` counts the articles with a read date, which an empty search lists.
    """
    columns = ("feed", "is_read")
    if match is None:
        found = distinct_articles(read_history(live(articles)).select("article_id", *columns))
    else:
        found = matching_articles(articles, docs, match, postings=postings, tokenized=tokenized, columns=columns)
    found = found.where(F.col("feed").isNotNull() & (F.col("feed") != ""))
    return found.groupBy("feed").agg(
        F.count(F.lit(1)).alias("matching_articles"),
        F.count_if(F.col("is_read") == 0).cast("bigint").alias("matching_unread"),
    )


__all__ = ["digest", "export_json", "match_counts_by_feed", "search_with_content"]
