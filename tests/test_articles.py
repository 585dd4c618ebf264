import pytest
from pyspark.sql import functions as F

from feedscope.functions.columns import utc_text
from feedscope.operators.aggregates import feed_counts, library_stats, library_stats_approx
from feedscope.operators.match import term
from feedscope.plans.article_search import recent_reads, search, top_feeds
from tests.helpers import make_articles, make_docs

DAY = 86400
T0 = 1_700_000_000


@pytest.fixture(scope="module")
def lib(spark):
    arts = make_articles(spark, [
        {"article_id": "a1", "feed": "A", "published_s": T0, "read_s": T0 + 5, "is_read": 1, "search_id": 1, "summary": "s1"},
        {"article_id": "a2", "feed": "A", "published_s": T0, "is_read": 0, "search_id": 2},
        {"article_id": "a3", "feed": "", "published_s": T0 + DAY, "is_read": None, "search_id": 3},
        {"article_id": "a4", "feed": None, "published_s": None, "read_s": T0 + 9, "is_read": 1, "is_starred": 1, "search_id": 4},
        {"article_id": "a5", "feed": "Two Words", "is_archived": 1, "read_s": T0 + 99, "is_read": 1, "search_id": 5},
        {"article_id": "a6", "feed": "O'Neil", "is_archived": None, "search_id": 6},
        {"article_id": "a7", "feed": "A", "published_s": T0 + 2 * DAY, "search_id": 999},
        {"article_id": "a8", "feed": "A", "published_s": T0 + 3 * DAY, "search_id": None},
        # An exact copy of a1 later in the table.
        {"article_id": "a1", "feed": "A", "published_s": T0, "read_s": T0 + 5, "is_read": 1, "search_id": 1, "summary": "s1"},
    ])
    docs = make_docs(spark, [{"search_id": i, "body": "bike"} for i in range(1, 9)] + [{"search_id": 999 + 1, "body": "bike"}])
    return arts, docs


def test_search_filters_dedupes_orders_and_breaks_ties(lib):
    arts, docs = lib
    rows = search(arts, docs, term("bike"), k=None).collect()
    assert [r.article_id for r in rows] == ["a3", "a1", "a2", "a4"]
    assert rows[0].status == "unread" and rows[-1].published is None
    assert rows[1].published == "2023-11-14 22:13:20" and rows[1].preview == "s1"
    assert rows[-1].starred == "starred" and rows[0].starred == ""


def test_limit_cuts_after_tie_break(lib):
    arts, docs = lib
    assert [r.article_id for r in search(arts, docs, term("bike"), k=2).collect()] == ["a3", "a1"]


def test_feed_filter_is_literal(lib):
    arts, docs = lib
    assert search(arts, docs, term("bike"), feed="Two_Words", k=None).count() == 0
    assert search(arts, docs, term("bike"), feed="O'Neil", k=None).count() == 0
    assert [r.article_id for r in search(arts, docs, term("bike"), feed="A", k=None).collect()] == ["a1", "a2"]


def test_status_filters(lib):
    arts, docs = lib
    assert [r.article_id for r in search(arts, docs, term("bike"), status="unread", k=None).collect()] == ["a2"]
    assert [r.article_id for r in search(arts, docs, term("bike"), status="starred").collect()] == ["a4"]


def test_bad_parameters(lib):
    arts, docs = lib
    with pytest.raises(ValueError):
        search(arts, docs, term("bike"), k=0)
    with pytest.raises(ValueError):
        search(arts, docs, term("bike"), status="new")
    with pytest.raises(ValueError):
        recent_reads(arts, k=-1)
    with pytest.raises(ValueError):
        top_feeds(arts, k=0)


def test_recent_reads(lib):
    arts, _ = lib
    assert [r.article_id for r in recent_reads(arts).collect()] == ["a4", "a1"]
    assert recent_reads(arts, status="unread").count() == 0
    assert recent_reads(arts).first().read_date == "2023-11-14 22:13:29"


def test_feed_counts_and_stats(lib):
    arts, _ = lib
    counts = {r.feed: (r.article_count, r.unread_count) for r in feed_counts(arts).collect()}
    assert counts == {"A": (4, 3)}
    s = library_stats(arts).first()
    assert tuple(s) == (6, 2, 3, 1, 2)
    a = library_stats_approx(arts).first()
    assert tuple(a)[:4] == (6, 2, 3, 1) and a.approx_total_feeds == 2.0


def test_stats_without_live_rows(spark):
    arts = make_articles(spark, [{"article_id": "x", "is_archived": 1, "feed": "A", "is_read": 1}])
    assert tuple(library_stats(arts).first()) == (0, None, None, None, 0)


def test_top_feeds_ranks_and_unbounded(spark):
    arts = make_articles(spark, [{"article_id": f"i{i}", "feed": f} for i, f in enumerate("bbaaccca")])
    top = top_feeds(arts, k=2).collect()
    assert [(r.rank, r.feed, r.article_count) for r in top] == [(1, "a", 3), (2, "c", 3)]
    full = top_feeds(arts, k=None).collect()
    assert [(r.rank, r.feed) for r in full] == [(1, "a"), (2, "c"), (3, "b")]


def test_utc_text_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(utc_text(F.lit(1710037800)).alias("t")).first()
        assert row.t == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_search_counts_recent_reads(spark, sf001):
    from feedscope.plans import jobs

    empty = jobs.search_result_count(spark, sf001, match="*", k=7).first().result_count
    assert empty == min(7, jobs.recent_reads(spark, sf001, k=None).count())


def test_approx_feed_count_error(spark):
    from pyspark.sql import functions as F

    # Invented library with 200,000 distinct feed names, one article each.
    arts = spark.range(200_000).select(
        F.concat(F.lit("id"), F.col("id").cast("string")).alias("article_id"),
        F.concat(F.lit("feed "), F.col("id").cast("string")).alias("feed"),
        F.lit(1).alias("is_read"), F.lit(0).alias("is_starred"), F.lit(0).alias("is_archived"),
    )
    row = library_stats_approx(arts).first()
    assert row.total_articles == 200_000
    assert abs(row.approx_total_feeds - 200_000) / 200_000 <= 0.05


def test_stores_hold_every_row_once(spark, sf001):
    from feedscope.plans import jobs
    from feedscope.sources import tables

    articles, docs = tables.library(spark, sf001)
    assert jobs.document_store(spark, sf001).rows.count() == docs.count()
    assert jobs.article_store(spark, sf001).rows.count() == articles.select("article_id").distinct().count()


def test_empty_searches_return_recent_reads(spark, sf001):
    from feedscope.plans import jobs

    want = jobs.recent_reads(spark, sf001).collect()
    for match in ("", "*"):
        assert jobs.search_articles(spark, sf001, match).collect() == want
        assert jobs.search_result_count(spark, sf001, match).first().result_count == len(want)


def test_numbers_follow_the_order_over_partitions(spark):
    from feedscope.plans.article_search import numbered

    rows = numbered(spark.range(5000).repartition(7), [F.col("id").desc()], "n", bounded=False)
    assert {(r.n, r.id) for r in rows.collect()} == {(5000 - i, i) for i in range(5000)}


def test_feed_activity_months(spark):
    from feedscope.operators.aggregates import feed_activity

    jan, feb = 1704067200, 1706745600  # 2024-01-01 and 2024-02-01, UTC
    arts = make_articles(spark, [
        {"article_id": "a", "feed": "F", "published_s": jan, "is_read": 1},
        {"article_id": "a", "feed": "F", "published_s": jan, "is_read": 1},
        {"article_id": "b", "feed": "F", "published_s": jan + 5, "is_read": None},
        {"article_id": "c", "feed": "F", "published_s": feb, "is_read": 0},
        {"article_id": "d", "feed": "", "published_s": feb},
        {"article_id": "e", "feed": "F", "published_s": None},
        {"article_id": "f", "feed": "F", "published_s": feb, "is_archived": 1},
    ])
    got = sorted(tuple(r) for r in feed_activity(arts).collect())
    assert got == [("F", "2024-01", 2, 1, 0), ("F", "2024-02", 1, 0, 1)]
