"""Imports and later saves of articles, on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from feedscope.operators.aggregates import feed_name_variants
from feedscope.operators.changes import changed_texts, refresh_articles
from feedscope.sources import schema, tables

from .helpers import make_articles, make_docs


def make_changes(spark, rows):
    names = schema.ARTICLE_CHANGES.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema.ARTICLE_CHANGES)


def test_last_change_counts_and_twice_is_once(spark):
    articles = make_articles(spark, [dict(article_id=i, title="old") for i in "aabcd"])
    changes = make_changes(spark, [
        dict(change_id=1, changed_s=9, article_id="a", title="late"),
        dict(change_id=2, changed_s=5, article_id="a", title="early"),
        dict(change_id=3, changed_s=5, article_id="b", is_deleted=1),
        dict(change_id=4, changed_s=5, article_id="c", is_deleted=1),
        dict(change_id=5, changed_s=5, article_id="c", title=None),
        dict(change_id=6, changed_s=1, article_id="unknown", is_deleted=1),
        dict(change_id=7, changed_s=1, article_id="new", title="new"),
    ])
    once = refresh_articles(articles, changes)
    got = {(r.article_id, r.title, r.changed_s) for r in once.collect()}
    assert got == {("a", "late", 9), ("c", None, 5), ("d", "old", None), ("new", "new", 1)}
    assert once.count() == 4
    assert {(r.article_id, r.title, r.changed_s) for r in refresh_articles(once, changes).collect()} == got


def test_only_changed_texts_are_built_again(spark):
    docs = make_docs(spark, [dict(search_id=i, title="t", body="b") for i in range(4)])
    changes = make_changes(spark, [
        dict(change_id=1, changed_s=1, article_id="a", search_id=0, title="t", body="b", is_read=1),
        dict(change_id=2, changed_s=1, article_id="b", search_id=1, title="t", body=None),
        dict(change_id=3, changed_s=1, article_id="c", search_id=2, is_deleted=1),
        dict(change_id=4, changed_s=1, article_id="d", search_id=9, title="n"),
        dict(change_id=5, changed_s=1, article_id="e", search_id=None, title="n"),
    ])
    got = {(r.search_id, r.deleted) for r in changed_texts(docs, changes).collect()}
    assert got == {(1, False), (2, True), (9, False)}


def test_export_columns_are_found_by_name(spark):
    articles = make_articles(spark, [dict(article_id=" a ", title="", search_id=5, html_zlib=b"\x00")] * 2)
    renamed = [F.col(n).alias(e) for n, e in zip(articles.columns, schema.EXPORT_NAMES)]
    export = articles.select(F.lit(1).alias("more"), *reversed(renamed)).withColumn("read", F.lit(0).cast("bigint"))
    got = tables.import_articles(export)
    assert got.dtypes == articles.dtypes and got.collect() == articles.collect()
    with pytest.raises(ValueError, match="feedName"):
        tables.import_articles(export.drop("feedName"))


def test_absent_column_fails_at_read_time(spark, tmp_path):
    path = str(tmp_path / "articles")
    make_articles(spark, [dict(article_id="a")]).withColumnRenamed("is_archived", "archived").write.parquet(path)
    with pytest.raises(ValueError, match="is_archived"):
        tables.read_articles(spark, path)


def test_spellings_of_a_feed_name(spark):
    names = ["Two Words", "Two Words", "two  words", "Two_Wörds", "TwoWords", "--", "!!"]
    articles = make_articles(spark, [dict(article_id=str(i), feed=f) for i, f in enumerate(names)])
    got = {tuple(r) for r in feed_name_variants(articles).collect()}
    assert got == {(f, "two words", "Two Words", n) for f, n in (("Two Words", 2), ("two  words", 1), ("Two_Wörds", 1))}
