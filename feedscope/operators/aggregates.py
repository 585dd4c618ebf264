"""Per-feed and whole-library counts over live articles.

Copies of an article are de-duplicated on ``article_id`` first. The partial
aggregate before each shuffle collapses local copies, so even a feed or an
article id holding a large share of all rows sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_text
from ..functions.text import tokens
from .filters import distinct_articles, live


def _flag_count(cond) -> F.Column:
    # NULL when there are no rows at all, as SQL's SUM of CASE does.
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def feed_counts(articles: DataFrame) -> DataFrame:
    """``feed, article_count, unread_count`` per live, non-empty feed name.

    Names compare exactly (case, white space, accents and width count).
    """
    rows = live(articles).where(F.col("feed").isNotNull() & (F.col("feed") != ""))
    rows = distinct_articles(rows.select("article_id", "feed", "is_read"))
    return rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(F.col("is_read") == 0).cast("bigint").alias("unread_count"),
    )


def _stats_columns():
    return [
        F.count(F.lit(1)).alias("total_articles"),
        _flag_count(F.col("is_read") == 1).alias("read_articles"),
        _flag_count(F.col("is_read") == 0).alias("unread_articles"),
        _flag_count(F.col("is_starred") == 1).alias("starred_articles"),
    ]


def library_stats(articles: DataFrame) -> DataFrame:
    """One row: total, read, unread, starred and distinct feeds (exact).

    A NULL flag counts in none of the flag columns; the empty feed name is a
    feed and NULL is not. With no live article: 0, NULL, NULL, NULL, 0.
    """
    rows = distinct_articles(
        live(articles).select("article_id", "feed", "is_read", "is_starred")
    )
    return rows.agg(*_stats_columns(), F.count_distinct("feed").alias("total_feeds"))


def library_stats_approx(articles: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`library_stats`, with a HyperLogLog++ estimate of the feeds.

    ``rsd`` is the relative standard deviation of the estimate; 0.02 keeps
    the error under 5% in about 95% of runs while the sketch stays a few KB.
    """
    rows = distinct_articles(
        live(articles).select("article_id", "feed", "is_read", "is_starred")
    )
    return rows.agg(
        *_stats_columns(),
        F.approx_count_distinct("feed", rsd).cast("double").alias("approx_total_feeds"),
    )


def feed_activity(articles: DataFrame) -> DataFrame:
    """Per feed and month of publication (UTC, ``YYYY-MM``): live articles,
    read and unread. Shows feeds that went quiet or flood the library.

    Feeds compare exactly; NULL and empty feeds and articles without a
    publication time are left out. Copies count once.
    """
    rows = live(articles).where(
        F.col("feed").isNotNull() & (F.col("feed") != "") & F.col("published_s").isNotNull()
    )
    rows = distinct_articles(rows.select("article_id", "feed", "published_s", "is_read"))
    month = F.substring(utc_text(F.col("published_s")), 1, 7)
    return rows.groupBy("feed", month.alias("month")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("is_read") == 1).cast("bigint").alias("read_articles"),
        F.count_if(F.col("is_read") == 0).cast("bigint").alias("unread_articles"),
    )


def feed_name_variants(articles: DataFrame) -> DataFrame:
    """Feed names of live articles that are spellings of one another.

    Names with the same tokens in the same order are variants: case, accents,
    white space and punctuation do not matter. One row per name that has
    another variant: ``feed, name_key`` (the tokens), ``main_feed`` (the variant
    with most articles, ties to the first by code point) and ``article_count``.
    """
    names = feed_counts(articles).select(
        "feed", F.array_join(tokens(F.col("feed")), " ").alias("name_key"), "article_count"
    )
    names = names.where(F.col("name_key") != "")
    groups = names.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("names"),
        F.min(F.struct(-F.col("article_count"), F.col("feed").alias("main_feed"))).alias("first"),
    )
    groups = groups.where("names > 1").select("name_key", "first.main_feed")
    return names.join(groups, "name_key").select("feed", "name_key", "main_feed", "article_count")


def words_by_month(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """In how many articles each word of title or body occurs per month (UTC).

    Counts live articles with a publication time and a search row. ``share``
    is ``articles`` divided by all such articles of the month.
    """
    rows = live(articles).where(F.col("published_s").isNotNull() & F.col("search_id").isNotNull())
    rows = distinct_articles(rows.select("article_id", "published_s", "search_id"))
    month = F.substring(utc_text(F.col("published_s")), 1, 7)
    # Articles that share a search row and a month become one row, so its text is split once.
    links = rows.groupBy("search_id", month.alias("month")).agg(F.count(F.lit(1)).alias("linked"))
    totals = links.join(docs.select("search_id"), "search_id", "left_semi")
    totals = totals.groupBy("month").agg(F.sum("linked").alias("total"))
    words = F.array_distinct(F.concat(tokens(F.col("title")), tokens(F.col("body"))))
    found = links.join(docs.select("search_id", "title", "body"), "search_id")
    found = found.select("month", "linked", F.explode(words).alias("term"))
    counts = found.groupBy("month", "term").agg(F.sum("linked").alias("articles"))
    # One row per calendar month: small enough to broadcast at any library size.
    return counts.join(F.broadcast(totals), "month").select(
        "month", "term", "articles", (F.col("articles") / F.col("total")).alias("share")
    )
