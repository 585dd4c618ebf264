"""Which unread articles the reader is likely to star.

A logistic regression learns from the read articles, starred or not. It sees the
distinct words of the body, those of the title apart from them, and the feed and
author as one word each. Words are hashed to a fixed number of features, so the
model stays the same size however large the library grows. Its L1 penalty leaves
weight on few of them: a taste for one word or feed is not spread over others
that merely go with it.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..sources.sinks import stored
from .filters import distinct_articles, live

FEATURES = 1 << 18


def _marked(mark: str, words: Column) -> Column:
    """``words`` told apart from those of the body by a mark that no token holds."""
    return F.array_compact(F.transform(words, lambda word: F.concat(F.lit(f"{mark}: "), word)))


def _features(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """``article_id, title, feed, is_read, is_starred, features`` of every live article."""
    columns = ["article_id", "title", "feed", "author", "is_read", "is_starred"]
    rows = distinct_articles(live(articles).select("search_id", *columns))
    words = docs.select("search_id", F.array_distinct(tokens(F.col("body"))).alias("words"))
    # Articles without a search row skip the join, where they would all meet in one task.
    linked = rows.where(F.col("search_id").isNotNull()).join(words, "search_id", "left")
    loose = rows.where(F.col("search_id").isNull()).withColumn("words", F.lit(None).cast("array<string>"))
    rows = linked.unionByName(loose).withColumn(
        "words",
        F.concat(
            F.coalesce("words", F.array().cast("array<string>")),
            _marked("title", F.array_distinct(tokens(F.col("title")))),
            _marked("feed", F.array("feed")),
            _marked("author", F.array("author")),
        ),
    )
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(rows)
    return hashed.select("article_id", "title", "feed", "is_read", "is_starred", "features")


def star_chances(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """``article_id, title, feed, score`` for every live unread article.

    ``score`` is the estimated chance that the reader stars it. If no read article
    is starred, or all are, nothing can be learned and all scores are equal.
    """
    rows = stored(_features(articles, docs), "article_features")
    known = rows.where("is_read = 1 AND is_starred IN (0, 1)").select(F.col("is_starred").cast("double").alias("label"), "features")
    share = known.agg(F.avg("label")).first()[0]
    unread = rows.where("is_read = 0")
    if share in (None, 0.0, 1.0):
        return unread.select("article_id", "title", "feed", F.lit(share or 0.0).alias("score"))
    model = LogisticRegression(regParam=0.002, elasticNetParam=1.0, standardization=False, maxIter=100).fit(known)
    score = vector_to_array("probability")[1]
    return model.transform(unread).select("article_id", "title", "feed", score.alias("score"))
