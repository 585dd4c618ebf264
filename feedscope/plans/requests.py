"""Stored search requests, all answered in one job.

Requests are first reduced to distinct texts and those to distinct questions, so
a text asked a million times is searched once. All searches share one pass over
the postings (see :mod:`feedscope.operators.match_many`); recently read articles,
feeds and statistics are computed once for all requests that ask for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import preview
from ..operators.aggregates import library_stats
from ..operators.filters import check_limit, distinct_articles, live, read_history
from ..operators.match_many import matching_docs, phrase_text
from ..operators.query_text import parse_request, parse_search
from ..operators.records import article_records, feed_records, stats_record
from ..sources.sinks import stored
from .article_search import top_feeds

_PARSED = (
    "query string, kind string, status string, feed string, search string, "
    "phrases array<string>, program array<int>, problem string"
)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for query in batch.column(0).to_pylist():
            request = parse_request(query)
            row = {"query": query, **request._asdict(), "phrases": [], "program": [], "problem": None}
            if request.search:
                try:
                    phrases, row["program"] = parse_search(request.search)
                    row["phrases"] = [phrase_text(p) for p in phrases]
                except ValueError as error:
                    row["problem"] = str(error)
            rows.append(row)
        schema = pa.schema(
            [(name, pa.string()) for name in ("query", "kind", "status", "feed", "search")]
            + [("phrases", pa.list_(pa.string())), ("program", pa.list_(pa.int32())), ("problem", pa.string())]
        )
        yield pa.RecordBatch.from_pylist(rows, schema)


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct text in ``requests.query``: what it asks for, or its ``problem``."""
    return requests.select(F.coalesce("query", F.lit("")).alias("query")).distinct().mapInArrow(_parse, _PARSED)


def invalid_requests(requests: DataFrame, parsed: DataFrame) -> DataFrame:
    """``request_id, query, problem`` of the requests that cannot be answered."""
    bad = parsed.where("problem IS NOT NULL").select("query", "problem")
    return requests.select("request_id", "query").join(bad, "query").select("request_id", "query", "problem")


_QUESTION = ["kind", "status", "feed", "search"]


def _first(rows: DataFrame, time: str, k: int | None) -> DataFrame:
    """The newest ``k`` articles of each question; tasks cut their own rows to ``k`` before the shuffle."""
    newest = Window.partitionBy(*_QUESTION).orderBy(F.col(time).desc_nulls_last(), "article_id")
    ranked = rows.select(*_QUESTION, "article_id", F.row_number().over(newest).alias("position"))
    return ranked if k is None else ranked.where(F.col("position") <= k)


def _recent(articles: DataFrame, asked: DataFrame, k: int | None) -> DataFrame:
    """Recently read articles for the questions without a search."""
    rows = distinct_articles(read_history(live(articles)).select("article_id", "read_s", "is_starred", "feed"))
    # An article answers questions about all articles or its kind, in all feeds or its own.
    starred = F.when(F.col("is_starred") == 1, F.lit("starred"))
    rows = rows.select(
        "article_id", "read_s", F.coalesce("feed", F.lit("")).alias("own"),
        F.explode(F.array_compact(F.array(F.lit("all"), F.lit("read"), starred))).alias("status"),
    )
    rows = rows.select("article_id", "read_s", "status", F.explode(F.array_distinct(F.array(F.lit(""), "own"))).alias("feed"))
    return _first(asked.where("kind = 'articles' AND search = ''").join(rows, ["status", "feed"]), "read_s", k)


def _found(articles: DataFrame, postings: DataFrame, asked: DataFrame, parsed: DataFrame, k: int | None) -> DataFrame:
    """The newest matching articles for the questions with a search."""
    searches = parsed.where("search != ''").select("search", "phrases", "program").distinct()
    rows = distinct_articles(
        live(articles).select("article_id", "search_id", "published_s", "is_read", "is_starred", F.col("feed").alias("own"))
    )
    hits = matching_docs(postings, searches).join(rows, "search_id").join(asked.where("search != ''"), "search")
    fits = (
        F.when(F.col("status") == "starred", F.col("is_starred") == 1)
        .when(F.col("status") == "read", F.col("is_read") == 1)
        .when(F.col("status") == "unread", F.col("is_read") == 0)
        .otherwise(True)
    )
    return _first(hits.where(fits & ((F.col("feed") == "") | (F.col("own") == F.col("feed")))), "published_s", k)


def answer_requests(
    articles: DataFrame, postings: DataFrame, requests: DataFrame, k: int | None = 20, parsed: DataFrame | None = None
) -> DataFrame:
    """``request_id, position, id, title, text, url``: the records of every request.

    ``requests`` has a ``request_id`` and a typed ``query`` per row. Each request
    gets at most ``k`` records, counted from 1 in their order; one that is not
    well formed gets none (see :func:`invalid_requests`). ``parsed`` takes the
    stored result of :func:`parse_requests`, if there is one.
    """
    check_limit(k)
    parsed = stored(parse_requests(requests), "parsed_requests") if parsed is None else parsed
    parsed = parsed.where("problem IS NULL")
    asked = parsed.select(_QUESTION).distinct()
    tops = stored(_recent(articles, asked, k).unionByName(_found(articles, postings, asked, parsed, k)), "request_hits")
    shown = articles.join(tops.select("article_id").distinct(), "article_id", "left_semi")
    shown = distinct_articles(shown.select("article_id", "title", "feed", preview(F.col("summary")).alias("preview")))
    shown = article_records(shown, "article_id")
    records = tops.join(shown, "article_id").select(*_QUESTION, "position", "id", "title", "text", "url")

    def whole(kind: str, rows: DataFrame) -> DataFrame:
        question = [F.lit(value).alias(name) for name, value in zip(_QUESTION, (kind, "all", "", ""))]
        return rows.select(*question, "position", "id", "title", "text", "url")

    feeds = feed_records(top_feeds(articles, k), "rank").withColumnRenamed("rank", "position")
    stats = stats_record(library_stats(articles)).withColumn("position", F.lit(1))
    records = records.unionByName(whole("feeds", feeds)).unionByName(whole("stats", stats))
    answers = parsed.select("query", *_QUESTION).join(records, _QUESTION)
    texts = requests.select("request_id", F.coalesce("query", F.lit("")).alias("query"))
    return texts.join(answers, "query").select("request_id", "position", "id", "title", "text", "url")
