"""User-facing article queries: search, recent reads and top feeds.

Plan shape of a search: filter live articles (pushed into the scan, only ids
and times read), semi-join to the search ids a match selects, de-duplicate,
keep the newest k (Spark's TakeOrderedAndProject merges per-partition top-k
lists), and only then fetch bodies and the shown columns of the k returned
rows and compute their snippets and labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import preview, starred_label, status_label, utc_text
from ..functions.html import blob_text
from ..functions.snippet import snippet
from ..operators.content import choose_content
from ..operators.aggregates import feed_counts
from ..operators.filters import (
    check_limit,
    check_status,
    distinct_articles,
    in_feed,
    live,
    read_history,
    with_status,
)
from ..operators.match import Match, index_ids, scan_ids
from ..operators.newest_first import TimedPostings
from ..sources.sinks import shared_dir

SEARCH_COLUMNS = [
    "article_id", "title", "feed", "author", "url",
    "published", "status", "starred", "preview", "snippet",
]
RECENT_COLUMNS = [
    "article_id", "title", "feed", "author", "url",
    "published", "status", "starred", "preview", "read_date",
]
# Largest top-k result that is broadcast explicitly, as ids or as ids with
# snippets of up to 32 tokens: tens of MB at most. Bigger results (and unlimited
# ones) are joined as adaptive execution decides from their size.
BROADCAST_ROWS = 100_000


def _small(k: int | None) -> bool:
    return k is not None and k <= BROADCAST_ROWS


def bounded(df: DataFrame, k: int | None) -> DataFrame:
    """``df`` hinted for broadcast when it holds at most k <= BROADCAST_ROWS rows."""
    return F.broadcast(df) if _small(k) else df


_SHOWN = [
    "article_id", "title", "feed", "author", "url", "published_s",
    "is_read", "is_starred", "summary",
]


def _newest(df: DataFrame, time_col: str, k: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(time_col).desc_nulls_last(), F.col("article_id").asc())
    return ordered if k is None else ordered.limit(k)


def _presented(df: DataFrame) -> list:
    return [
        "article_id", "title", "feed", "author", "url",
        utc_text(F.col("published_s")).alias("published"),
        status_label(F.col("is_read")).alias("status"),
        starred_label(F.col("is_starred")).alias("starred"),
        preview(F.col("summary")).alias("preview"),
    ]


def matching_articles(
    articles: DataFrame,
    docs: DataFrame | None,
    match: Match,
    status: str = "all",
    feed: str | None = None,
    postings: DataFrame | None = None,
    tokenized: bool = False,
    columns: tuple[str, ...] = (),
    bits: DataFrame | None = None,
) -> DataFrame:
    """Distinct live articles (status and feed applied) whose search row matches.

    Returns ``article_id``, ``search_id`` and ``columns``; name only those that
    are needed, as all are shuffled. With ``postings`` the match is answered
    from the index, otherwise by scanning ``docs``. A NULL or dangling
    ``search_id`` never matches.
    """
    check_status(status)
    arts = in_feed(with_status(live(articles), status), feed).select("article_id", "search_id", *columns)
    ids = index_ids(postings, match, bits) if postings is not None else scan_ids(docs, match, tokenized)
    return distinct_articles(arts.join(ids, "search_id", "left_semi"))


def certain_postings(
    articles: DataFrame, match: Match, timed: TimedPostings, status: str = "all", feed: str | None = None, k: int | None = 20
) -> tuple[DataFrame, DataFrame]:
    """The newest postings and term bits, just enough to find the first ``k`` rows of a search.

    A common word is decided by the newest part; only a rare one, or one that few
    articles of the status and feed hold, reads on to the oldest.
    """
    parts = 1
    # Only articles without a time are left after the last dated part.
    while k is not None and parts < len(timed.bounds):
        known = articles.where(F.col("published_s") >= timed.bounds[parts - 1])
        postings, bits = timed.newest(parts)
        found = matching_articles(known, None, match, status, feed, postings, bits=bits)
        if found.limit(k).count() == k:
            return postings, bits
        parts *= 2
    return timed.newest(len(timed.bounds) + 1)


def search(
    articles: DataFrame,
    docs: DataFrame,
    match: Match,
    status: str = "all",
    feed: str | None = None,
    k: int | None = 20,
    postings: DataFrame | None = None,
    tokenized: bool = False,
    with_content: bool = False,
    store=None,
    pages=None,
    bits: DataFrame | None = None,
) -> DataFrame:
    """Newest-first keyword search over live articles.

    Returns the columns of :data:`SEARCH_COLUMNS`, ordered by publication
    time (NULL last) and then ``article_id``. ``k=None`` returns every match.
    Pass ``postings`` (see :func:`feedscope.operators.postings.postings`) to
    answer the match from the index instead of scanning ``docs`` (with ``bits``,
    its stored term bits, if there are any), and a
    :class:`feedscope.operators.docstore.DocStore` as ``store`` to read the
    bodies of the returned rows from it instead of from ``docs``; likewise
    a page store as ``pages`` serves their pages when ``with_content``.
    """
    check_limit(k)
    found = matching_articles(articles, docs, match, status, feed, postings, tokenized, ("published_s",), bits)
    top = _newest(found, "published_s", k).select("article_id", "search_id")
    cores = articles.sparkSession.sparkContext.defaultParallelism
    # The returned rows stay narrow until the end: ids, then ids and snippets
    # are the broadcast side. Each has its search row, so the joins are inner.
    if store is not None:
        hits = store.join_to(top, broadcast_hits=_small(k))
    else:
        hits = docs.select("search_id", "body").join(bounded(top, k), "search_id")
    if k is not None:
        # Deal the rows over the cores; the join can leave them all in one task.
        hits = hits.repartition(min(k, cores))
    hits = hits.select("article_id", snippet("body", tuple(match.hit_phrases())).alias("snippet"))
    shown = _SHOWN + (["html_zlib"] if with_content and pages is None else [])
    rows = distinct_articles(articles.select(shown).join(bounded(hits, k), "article_id"))
    columns = SEARCH_COLUMNS
    if with_content:
        columns = [*SEARCH_COLUMNS, "content", "content_source"]
        if pages is not None:
            rows = pages.join_to(rows, broadcast_hits=_small(k))
        if k is not None:
            rows = rows.repartition(min(k, cores))
    else:
        rows = rows.withColumn("html_zlib", F.lit(None).cast("binary"))
    if k is None:
        # A full sort samples its input, so the costly columns come after it.
        rows = _newest(rows, "published_s", None)
    content, source = choose_content(blob_text(F.col("html_zlib")), F.col("summary"))
    extra = [content.alias("content"), source.alias("content_source")] if with_content else []
    out = rows.select(*_presented(rows), "snippet", *extra, "published_s")
    return (out if k is None else _newest(out, "published_s", k)).select(columns)


def _recently_read(articles: DataFrame, status: str, feed: str | None, k: int | None) -> DataFrame:
    """``article_id`` and ``read_s`` of the most recently read live articles."""
    check_status(status)
    check_limit(k)
    rows = in_feed(with_status(read_history(live(articles)), status), feed)
    return _newest(distinct_articles(rows.select("article_id", "read_s")), "read_s", k)


def recent_reads(
    articles: DataFrame,
    status: str = "all",
    feed: str | None = None,
    k: int | None = 20,
    with_content: bool = False,
    pages=None,
) -> DataFrame:
    """Most recently read live articles (what an empty search returns).

    Only read articles with a read date qualify, so ``status='unread'``
    returns no rows. ``with_content`` adds their plain text, read from a page
    store if ``pages`` gives one.
    """
    top = _recently_read(articles, status, feed, k).select("article_id")
    shown = [*_SHOWN, "read_s"] + (["html_zlib"] if with_content and pages is None else [])
    rows = distinct_articles(articles.select(shown).join(bounded(top, k), "article_id"))
    if with_content and pages is not None:
        rows = pages.join_to(rows, broadcast_hits=_small(k))
    rows = _newest(rows, "read_s", k)
    extra = []
    if with_content:
        content, source = choose_content(blob_text(F.col("html_zlib")), F.col("summary"))
        extra = [content.alias("content"), source.alias("content_source")]
    return rows.select(*_presented(rows), utc_text(F.col("read_s")).alias("read_date"), *extra)


def result_count(
    articles: DataFrame,
    docs: DataFrame,
    match: Match | None,
    status: str = "all",
    feed: str | None = None,
    k: int | None = 20,
) -> DataFrame:
    """One row: how many rows a search returns (0 is a normal answer).

    ``match=None`` counts recent reads. Reads no column to be shown.
    """
    check_limit(k)
    if match is None:
        rows = _recently_read(articles, status, feed, k)
    else:
        rows = matching_articles(articles, docs, match, status, feed)
        rows = rows if k is None else rows.limit(k)
    return rows.agg(F.count(F.lit(1)).alias("result_count"))


def top_feeds(articles: DataFrame, k: int | None = 20) -> DataFrame:
    """The k feeds with most live articles, ranked from 1 (ties by feed name)."""
    check_limit(k)
    counts = feed_counts(articles)
    order = [F.col("article_count").desc(), F.col("feed").asc()]
    top = counts.orderBy(*order).limit(k) if k is not None else counts
    small = _small(k)
    ranked = numbered(top.select("feed", "article_count", "unread_count"), order, "rank", small)
    return ranked.orderBy("rank")


def numbered(df: DataFrame, order: list, name: str, bounded: bool) -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column in front.

    A bounded input (a top-k result) is numbered with a window over one
    partition. Anything else is written in order with each row's place in its
    partition, and the rows of earlier partitions are added to that.
    """
    if bounded:
        return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(name), "*")
    spark = df.sparkSession
    path = shared_dir(spark, f"numbered/{uuid.uuid4().hex}")
    # The lower 33 bits of the generated id count the rows of a partition.
    place = F.monotonically_increasing_id()
    df.orderBy(*order).select("*", place.alias("_place")).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, whatever the number of rows.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(parts), "_part").select(number.cast("int").alias(name), *df.columns)
