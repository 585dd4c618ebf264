"""Fetching articles by id, and reporting requested ids that do not exist.

Ids compare exactly: case, white space and new lines count. The request
list is reduced to distinct ids and semi-joined to the articles before any
page is inflated, so content is only extracted for requested articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import starred_label, status_label, utc_text
from .content import with_content
from .filters import distinct_articles

FETCH_COLUMNS = [
    "article_id", "title", "feed", "author", "url", "published", "read_date",
    "status", "starred", "content", "content_source",
]


def lookup(articles: DataFrame, ids: DataFrame, unique: bool = False) -> DataFrame:
    """Articles (archived too) whose ``article_id`` is in ``ids.article_id``."""
    wanted = ids.select("article_id").where(F.col("article_id").isNotNull()).distinct()
    return distinct_articles(articles.join(wanted, "article_id", "left_semi"), unique)


def fetch(articles: DataFrame, ids: DataFrame | None = None, unique: bool = False) -> DataFrame:
    """Requested articles with metadata defaults and their plain-text content.

    NULL title becomes ``Untitled``, NULL feed ``Unknown Feed``, NULL author,
    url and dates the empty string. With ``ids=None`` the whole corpus is
    fetched. A page that cannot be read falls back to the summary. ``unique``
    says that ``articles`` has no copies.
    """
    rows = distinct_articles(articles, unique) if ids is None else lookup(articles, ids, unique)
    return with_defaults(with_content(rows)).select(FETCH_COLUMNS)


def with_defaults(df: DataFrame) -> DataFrame:
    """Fetch presentation: NULL title ``Untitled``, NULL feed ``Unknown Feed``,
    NULL author, url and dates ``''``; labels for the read and starred flags.
    """
    return df.withColumns(
        {
            "title": F.coalesce("title", F.lit("Untitled")),
            "feed": F.coalesce("feed", F.lit("Unknown Feed")),
            "author": F.coalesce("author", F.lit("")),
            "url": F.coalesce("url", F.lit("")),
            "published": F.coalesce(utc_text(F.col("published_s")), F.lit("")),
            "read_date": F.coalesce(utc_text(F.col("read_s")), F.lit("")),
            "status": status_label(F.col("is_read")),
            "starred": starred_label(F.col("is_starred")),
        }
    )


def missing_ids(articles: DataFrame, ids: DataFrame) -> DataFrame:
    """Requested ids with no article: ``article_id, requests, first_request_id``.

    A NULL request is a miss of its own (one row with a NULL id). Requests
    are counted per id before the anti-join, so an id asked for very often
    is collapsed map-side instead of reaching one task row by row.
    """
    per_id = ids.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("request_id").alias("first_request_id"),
    )
    known = articles.select("article_id").distinct()
    return per_id.join(known, "article_id", "left_anti")
