"""Incremental versions of the feed counts, library statistics, postings and
a standing search, as Structured Streaming queries.

Exactly-once comes from Spark's checkpoint (offsets and operator state) plus
idempotent writes: aggregate results are written whole after each micro-batch,
into a folder of its own (see :func:`read_newest`), and postings are published
under the number of their batch, so replaying a batch after a failure adds
nothing.

De-duplication keeps every article id seen (``dropDuplicates`` state), so a
copy of an article is ignored however late it arrives; the state grows with
the number of distinct articles and lives in the state store, spread over
executors by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_text
from ..operators import segments
from ..operators.filters import with_status
from ..operators.match import Match, selects
from ..sources.tables import exists, folder_names, where_dealt


def _live_distinct(articles: DataFrame, columns: list[str]) -> DataFrame:
    rows = articles.where(F.col("is_archived") == 0).select("article_id", *columns)
    return rows.dropDuplicates(["article_id"])


def publish_whole(result: DataFrame, out: str, batch_id: int) -> None:
    """Write a result that replaces the earlier ones, without taking those from their readers."""
    result.write.mode("overwrite").parquet(f"{out}/{batch_id:010d}")


def read_newest(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete result under ``out``."""
    names = sorted(folder_names(spark, out), reverse=True)
    return spark.read.parquet(next(f"{out}/{n}" for n in names if exists(spark, f"{out}/{n}/_SUCCESS")))


def feed_counts_query(articles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start a query keeping ``feed, article_count, unread_count`` in ``out``."""
    rows = _live_distinct(
        articles.where(F.col("feed").isNotNull() & (F.col("feed") != "")), ["feed", "is_read"]
    )
    counts = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(F.col("is_read") == 0).cast("bigint").alias("unread_count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_whole(batch, out, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def library_stats_query(articles: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start a query keeping the one-row library statistics in ``out``.

    Distinct counts are not available on streams, so the state holds one row
    per feed name (NULL included) and each batch folds those rows into the
    statistics: bounded by the number of feeds, not articles.
    """
    rows = _live_distinct(articles, ["feed", "is_read", "is_starred"])
    per_feed = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_read") == 1).alias("read"),
        F.count_if(F.col("is_read") == 0).alias("unread"),
        F.count_if(F.col("is_starred") == 1).alias("starred"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        stats = batch.agg(
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_articles"),
            F.sum("read").cast("bigint").alias("read_articles"),
            F.sum("unread").cast("bigint").alias("unread_articles"),
            F.sum("starred").cast("bigint").alias("starred_articles"),
            F.count("feed").cast("bigint").alias("total_feeds"),
        )
        publish_whole(stats, out, batch_id)

    writer = per_feed.writeStream.outputMode("complete").foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def postings_query(docs: DataFrame, out: str, checkpoint: str, trigger: dict | None = None):
    """Start a query that indexes each batch in the segments under ``out``.

    Read them with :func:`feedscope.operators.segments.read_segments`. Small
    batches are merged as more arrive, and a replayed batch is left out.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        segments.add_segment(batch.sparkSession, out, batch, version=batch_id)

    writer = docs.writeStream.foreachBatch(publish)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def search_alerts_query(
    articles: DataFrame,
    docs: DataFrame,
    match: Match,
    out: str,
    checkpoint: str,
    status: str = "all",
    trigger: dict | None = None,
):
    """Start a standing search: each live matching article is reported once.

    Both tables arrive as streams in any order; a stream-stream inner join on
    ``search_id`` pairs an article with its search row whichever comes first.
    Search rows are dealt out by ``search_id`` before they are matched, so that
    all tasks share the tokenizing even if a batch is one file.
    The Parquet file sink commits each batch exactly once.
    """
    arts = with_status(articles.where(F.col("is_archived") == 0), status)
    arts = arts.select("article_id", "feed", "title", "published_s", "search_id").dropDuplicates(["article_id"])
    dealt = docs.repartition("search_id")
    hits = where_dealt(dealt, selects(match, docs)).select(F.col("search_id").alias("doc_id"))
    alerts = arts.join(hits, arts["search_id"] == hits["doc_id"]).select(
        "article_id", "feed", "title", utc_text(F.col("published_s")).alias("published")
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", out)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
