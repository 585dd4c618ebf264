"""Stores written by several tasks per bucket."""

import shutil

import pytest

from feedscope.operators import docstore, lookup, records
from feedscope.plans import jobs


@pytest.fixture
def small_files(sf001, tmp_path, monkeypatch):
    """A library of its own, whose stores take at most about 50 kB a file."""
    for name in ("articles", "search_docs", "fetch_ids"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    monkeypatch.setattr(docstore, "FILE_BYTES", 50_000)
    return str(tmp_path)


def test_several_tasks_write_a_bucket_of_articles(spark, small_files):
    store = jobs.article_store(spark, small_files)
    assert store.buckets == 1 and len(store.rows.inputFiles()) > 4
    articles = spark.read.parquet(f"{small_files}/articles.parquet").distinct()
    stored = store.rows.select(articles.columns)
    assert stored.count() == articles.count() and stored.exceptAll(articles).count() == 0


def test_search_rows_are_written_by_several_tasks(spark, small_files):
    store = jobs.document_store(spark, small_files)
    assert store.buckets == 1 and len(store.rows.inputFiles()) > 4
    docs = spark.read.parquet(f"{small_files}/search_docs.parquet").select("search_id", "body")
    stored = store.rows.select("search_id", "body")
    assert stored.count() == docs.count() and stored.exceptAll(docs).count() == 0


def test_documents_from_a_store_in_several_files(spark, small_files):
    found = jobs.article_documents(spark, small_files)
    assert len(found.inputFiles()) > 4
    articles, asked = (spark.read.parquet(f"{small_files}/{name}.parquet") for name in ("articles", "fetch_ids"))
    whole = records.documents(lookup.fetch(articles, asked))
    assert found.count() == whole.count() > 0 and found.exceptAll(whole).count() == 0
