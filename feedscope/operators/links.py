"""Consistency between articles and the full-text table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .filters import distinct_articles, live


def unsearchable(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Live articles search can never return: ``no_link`` or ``dangling`` link."""
    arts = live(articles).select("article_id", "search_id")
    # Articles without a link skip the join, where they would all meet in one task.
    linked = distinct_articles(arts.where(F.col("search_id").isNotNull()))
    dangling = linked.join(docs.select("search_id"), "search_id", "left_anti").select("article_id", "search_id")
    no_link = distinct_articles(arts.where(F.col("search_id").isNull()))
    return dangling.withColumn("reason", F.lit("dangling")).unionByName(no_link.withColumn("reason", F.lit("no_link")))


def orphans(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Search rows no article (archived included) points at."""
    # Distinct first: one link per search row however many copies point at it.
    linked = articles.select("search_id").where(F.col("search_id").isNotNull()).distinct()
    return docs.join(linked, "search_id", "left_anti").select("search_id", "title", "feed")


def stale_copies(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """Search rows whose copy of an article's title, author or feed differs.

    One row per (search_id, article_id) link, archived articles included,
    where at least one copied field differs (NULL-safe comparison);
    ``stale_fields`` names them in the order title, author, feed. Search
    finds an article by these copies, so a stale copy makes it findable by
    words it no longer has, or not by the ones it has.
    """
    arts = distinct_articles(
        articles.where(F.col("search_id").isNotNull()).select("article_id", "search_id", "title", "author", "feed")
    )
    copies = docs.select(
        "search_id",
        F.col("title").alias("doc_title"),
        F.col("author").alias("doc_author"),
        F.col("feed").alias("doc_feed"),
    )
    joined = arts.join(copies, "search_id")
    differs = [
        F.when(~F.col(f).eqNullSafe(F.col(f"doc_{f}")), F.lit(f)) for f in ("title", "author", "feed")
    ]
    return (
        joined.select("search_id", "article_id", F.concat_ws(",", *differs).alias("stale_fields"))
        .where(F.col("stale_fields") != "")
    )


def repaired_docs(articles: DataFrame, docs: DataFrame, written: DataFrame, unique: bool = False) -> DataFrame:
    """``article_id, search_id, title, author, feed, body``: one search row for every article.

    Title, author and feed are the article's own. The body is that of its search
    row; without one it is the article's plain text in ``written``. Articles
    without a search id, and all but the first of several that share one, get a
    new id above all others. Write the result before use: the new ids depend on
    how the rows lie.
    """
    columns = ["article_id", "search_id", "title", "author", "feed"]
    arts = distinct_articles(articles.select(columns), unique)
    top = arts.select("search_id").union(docs.select("search_id")).agg(F.max("search_id")).first()[0] or 0
    linked = arts.where(F.col("search_id").isNotNull())
    first = Window.partitionBy("search_id").orderBy("article_id")
    linked = linked.withColumn("keeps", F.row_number().over(first) == 1)
    # Articles without a link stay out of the joins, where they would all meet in one task.
    bodies = docs.select("search_id", "body", F.lit(True).alias("has_row"))
    linked = linked.join(bodies, "search_id", "left")
    loose = arts.where(F.col("search_id").isNull()).withColumns(
        {"keeps": F.lit(False), "body": F.lit(None).cast("string"), "has_row": F.lit(None).cast("boolean")}
    )
    rows = linked.unionByName(loose)
    found = rows.where("has_row")
    texts = written.select("article_id", F.col("content").alias("body"))
    others = rows.where("has_row IS NULL").drop("body").join(texts, "article_id", "left")
    new_id = F.monotonically_increasing_id() + F.lit(top + 1)
    kept_id = F.when(F.col("keeps"), F.col("search_id")).otherwise(new_id)
    return found.unionByName(others).withColumn("search_id", kept_id).select(*columns, "body")
