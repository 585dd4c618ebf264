from feedscope.operators.records import article_records, digest_entry, feed_records, stats_record


def test_article_records(spark):
    hits = spark.createDataFrame(
        [("a", "T", "F", ""), ("b", "T", None, None), ("c", None, "F", None)],
        "article_id string, title string, feed string, preview string",
    )
    got = {r.id: tuple(r) for r in article_records(hits).collect()}
    assert got["a"] == ("a", "T", "", "a")
    assert got["b"] == ("b", "T", "T from ", "b")
    assert got["c"] == ("c", None, " from F", "c")


def test_feed_and_stats_records(spark):
    feeds = spark.createDataFrame([(2, "B", 3, 0), (1, "A", 5, 2)], "rank int, feed string, article_count long, unread_count long")
    assert [tuple(r) for r in feed_records(feeds).collect()] == [
        ("A", "A", "Feed with 5 articles (2 unread)", None),
        ("B", "B", "Feed with 3 articles (0 unread)", None),
    ]
    stats = spark.createDataFrame([(0, None, None, None, 0)], "total_articles long, read_articles long, unread_articles long, starred_articles long, total_feeds long")
    assert stats_record(stats).first().text == "Total: 0, Read: null, Unread: null, Starred: null, Feeds: 0"


def test_digest_entry(spark):
    hits = spark.createDataFrame(
        [("T", None, "id1", "2024-01-01 00:00:00", "read", "starred", "x" * 250)],
        "title string, feed string, article_id string, published string, status string, starred string, preview string",
    )
    entry = hits.select(digest_entry().alias("e")).first().e
    assert entry == (
        "• T ()\n  ID: id1\n  Published: 2024-01-01 00:00:00\n  Status: read ⭐\n  Preview: " + "x" * 200 + "...\n"
    )
