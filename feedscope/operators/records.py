"""Result shaping: uniform (id, title, text, url) records and text entries.

These are column expressions over whole result tables; NULL parts of a
concatenation count as empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import nonempty


def _s(name: str):
    return F.coalesce(F.col(name), F.lit(""))


def article_records(hits: DataFrame, *keep: str) -> DataFrame:
    """Search hits as records: text is the preview, else ``<title> from <feed>``.

    ``url`` is the article id (the key to fetch it by), not the article link.
    The columns named in ``keep`` stay in front.
    """
    text = F.coalesce(F.col("preview"), F.concat(_s("title"), F.lit(" from "), _s("feed")))
    return hits.select(
        *keep, F.col("article_id").alias("id"), "title", text.alias("text"), F.col("article_id").alias("url")
    )


def feed_records(feeds: DataFrame, *keep: str) -> DataFrame:
    """Top feeds as records, in rank order: ``Feed with N articles (M unread)``."""
    text = F.format_string("Feed with %d articles (%d unread)", "article_count", "unread_count")
    return feeds.orderBy("rank").select(
        *keep, F.col("feed").alias("id"), F.col("feed").alias("title"), text.alias("text"),
        F.lit(None).cast("string").alias("url"),
    )


def stats_record(stats: DataFrame) -> DataFrame:
    """The statistics row as one record; a NULL count is written ``null``."""

    def num(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit("null"))

    text = F.concat(
        F.lit("Total: "), num("total_articles"),
        F.lit(", Read: "), num("read_articles"),
        F.lit(", Unread: "), num("unread_articles"),
        F.lit(", Starred: "), num("starred_articles"),
        F.lit(", Feeds: "), num("total_feeds"),
    )
    return stats.select(
        F.lit("stats").alias("id"), F.lit("Database Statistics").alias("title"),
        text.alias("text"), F.lit(None).cast("string").alias("url"),
    )


def digest_entry():
    """A short text entry for one search hit, with real line breaks."""
    star = F.when(F.col("starred") == "starred", F.lit(" ⭐")).otherwise(F.lit(""))
    return F.concat(
        F.lit("• "), _s("title"), F.lit(" ("), _s("feed"), F.lit(")\n"),
        F.lit("  ID: "), _s("article_id"), F.lit("\n"),
        F.lit("  Published: "), _s("published"), F.lit("\n"),
        F.lit("  Status: "), _s("status"), star, F.lit("\n"),
        F.lit("  Preview: "), F.coalesce(F.substring("preview", 1, 200), F.lit("")), F.lit("...\n"),
    )


def document_text():
    """A fetched article as one text document: metadata header, then content."""

    def optional(label: str, name: str):
        return F.when(nonempty(F.col(name)), F.concat(F.lit(label), F.col(name), F.lit("\n"))).otherwise(F.lit(""))

    star = F.when(F.col("starred") == "starred", F.lit(" ⭐")).otherwise(F.lit(""))
    body = (
        F.when(F.col("content_source") == "html", _s("content"))
        .when(
            F.col("content_source") == "summary",
            F.concat(F.lit("[Summary only - full HTML content not available]\n\n"), _s("content")),
        )
        .otherwise(F.lit("[No content available]"))
    )
    return F.concat(
        F.lit("Article: "), _s("title"), F.lit("\n\n"),
        F.lit("Feed: "), _s("feed"), F.lit("\n"),
        optional("Author: ", "author"),
        F.lit("Published: "), _s("published"), F.lit("\n"),
        optional("Read on: ", "read_date"),
        F.lit("Status: "), _s("status"), star, F.lit("\n"),
        optional("URL: ", "url"),
        F.lit("\n--- Content ---\n\n"),
        body,
    )


def documents(fetched: DataFrame) -> DataFrame:
    """``article_id, document`` for rows of :func:`feedscope.operators.lookup.fetch`."""
    return fetched.select("article_id", document_text().alias("document"))
