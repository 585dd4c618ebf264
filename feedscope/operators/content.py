"""Corpus-wide content extraction from stored pages.

Copies of an article are removed first (one shuffle on ``article_id``
carrying the compressed page, which is smaller than its text), then the
Python step runs once per article on the executors. A table without copies,
such as an article store, is passed with ``unique=True`` and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import has_html, nonempty
from ..functions.html import blob_problem, blob_text, html_to_text, inflate_html
from .filters import distinct_articles


def choose_content(text, summary):
    """(content, content_source): page text, else summary, else nothing.

    Text counts when non-empty; a summary counts when its length is above 0
    (a summary of spaces counts, markup is kept).
    """
    has_text = nonempty(text)
    has_summary = nonempty(summary)
    content = F.when(has_text, text).when(has_summary, summary)
    source = F.when(has_text, F.lit("html")).when(has_summary, F.lit("summary")).otherwise(F.lit("none"))
    return content, source


def inflate(articles: DataFrame, unique: bool = False) -> DataFrame:
    """``article_id, html`` for every article; NULL where the page is unreadable."""
    rows = distinct_articles(articles.select("article_id", "html_zlib"), unique)
    return rows.select("article_id", inflate_html("html_zlib").alias("html"))


def page_texts(articles: DataFrame, unique: bool = False) -> DataFrame:
    """``article_id, text``: plain text of each article's page (NULL without html)."""
    return inflate(articles, unique).select("article_id", html_to_text("html").alias("text"))


def with_content(df: DataFrame) -> DataFrame:
    """Add ``content`` and ``content_source`` from ``html_zlib`` and ``summary``."""
    content, source = choose_content(blob_text(F.col("html_zlib")), F.col("summary"))
    return df.withColumns({"content": content, "content_source": source})


def resolve_content(articles: DataFrame, unique: bool = False) -> DataFrame:
    """``article_id, content, content_source`` for every article, archived too."""
    rows = distinct_articles(articles.select("article_id", "html_zlib", "summary"), unique)
    return with_content(rows).select("article_id", "content", "content_source")


def content_source_counts(articles: DataFrame, unique: bool = False) -> DataFrame:
    """Articles per content source; all three sources appear, even at 0."""
    src = F.col("content_source")
    one = resolve_content(articles, unique).agg(
        F.count_if(src == "html").alias("html"),
        F.count_if(src == "summary").alias("summary"),
        F.count_if(src == "none").alias("none"),
    )
    return one.selectExpr(
        "stack(3, 'html', html, 'summary', summary, 'none', none) AS (content_source, articles)"
    ).select("content_source", F.col("articles").cast("bigint"))


def bad_blobs(articles: DataFrame, unique: bool = False) -> DataFrame:
    """Non-empty stored pages that yield no HTML, with the reason and size."""
    rows = distinct_articles(
        articles.where(has_html(F.col("html_zlib"))).select("article_id", "html_zlib"), unique
    )
    return (
        rows.select(
            "article_id",
            blob_problem("html_zlib").alias("problem"),
            F.octet_length("html_zlib").cast("bigint").alias("blob_bytes"),
        ).where(F.col("problem").isNotNull())
    )


def derive_search_docs(articles: DataFrame, unique: bool = False) -> DataFrame:
    """A full-text table built from articles: extracted content is the body.

    One row per non-NULL ``search_id``. Two different articles sharing a
    search_id make the job fail rather than pick one.
    """
    rows = distinct_articles(
        articles.where(F.col("search_id").isNotNull()).select(
            "article_id", "search_id", "title", "author", "feed", "html_zlib", "summary"
        ),
        unique,
    )
    rows = with_content(rows).select(
        "search_id", "article_id", "title", "author", "feed", F.col("content").alias("body")
    )
    grouped = rows.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.any_value(F.struct("title", "author", "feed", "body")).alias("doc"),
    )
    failure = F.raise_error(
        F.concat(F.lit("search_id shared by several articles: "), F.col("search_id").cast("string"))
    )
    # A filter is evaluated whichever columns are read.
    return grouped.where(F.when(F.col("articles") > 1, failure.cast("boolean")).otherwise(True)).select(
        "search_id", "doc.title", "doc.author", "doc.feed", "doc.body"
    )
