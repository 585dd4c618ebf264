"""Suggestions recover a made-up taste of the reader."""

import os

import pytest
from pyspark.sql import functions as F

from feedscope.functions.text import tokens
from feedscope.operators.suggestions import star_chances
from feedscope.plans import jobs
from feedscope.sources import tables

from .helpers import make_articles, make_docs


@pytest.mark.parametrize("taste", ["word", "feed"])
def test_what_decides_stars_comes_first(spark, data_root, taste):
    articles, docs = tables.library(spark, os.path.join(data_root, "sf0.1"))
    if taste == "word":
        liked = docs.select("search_id", F.array_contains(tokens(F.col("body")), "thing").alias("liked"))
        articles = articles.join(liked, "search_id")
    else:
        articles = articles.withColumn("liked", F.lit(False))
    read = F.when(F.xxhash64("article_id") % 4 != 0, 1).otherwise(0)
    articles = articles.withColumns({"is_read": read, "is_archived": F.lit(0), "is_starred": F.col("liked").cast("int")}).cache()
    if taste == "feed":
        # One feed against all others needs equal numbers to learn from.
        hot = F.coalesce(F.col("feed") == "Morning Ledger Digest", F.lit(False))
        copies = articles.where(hot).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3))))
        copies = copies.withColumn("article_id", F.concat("article_id", "copy")).drop("copy")
        articles = copies.unionByName(articles.where(~hot)).withColumns({"liked": hot, "is_starred": hot.cast("int")}).cache()
    known = articles.where("is_read = 1").groupBy("is_starred").count().collect()
    assert min(r["count"] for r in known) >= 500
    scores = star_chances(articles, docs).join(articles.select("article_id", "liked").distinct(), "article_id").toPandas()
    rank = scores.score.rank()
    good, bad = scores.liked.sum(), (~scores.liked).sum()
    right = (rank[scores.liked].sum() - good * (good + 1) / 2) / (good * bad)
    assert right >= 0.95 and scores.score.between(0, 1).all()


def test_every_unread_article_is_ranked(spark, sf001):
    rows = jobs.reading_suggestions(spark, sf001).orderBy("rank").collect()
    unread = spark.read.parquet(f"{sf001}/articles.parquet").where("is_archived = 0 AND is_read = 0")
    assert sorted(r.article_id for r in rows) == sorted(r.article_id for r in unread.select("article_id").distinct().collect())
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r.score, r.article_id) for r in rows] == sorted((-r.score, r.article_id) for r in rows)


@pytest.mark.parametrize("starred", [0, 1, None])
def test_nothing_to_learn_gives_equal_scores(spark, starred):
    read = [dict(article_id=f"r{i}", is_read=1, is_starred=starred) for i in range(3)]
    articles = make_articles(spark, read + [dict(article_id=i, search_id=1, feed=i) for i in "ab"])
    scores = star_chances(articles, make_docs(spark, [dict(search_id=1, body="x")])).collect()
    assert len(scores) == 2 and len({r.score for r in scores}) == 1 and 0 <= scores[0].score <= 1
