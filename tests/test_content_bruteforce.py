"""Content jobs on the real tables against a per-row Python brute force."""

import datetime as dt
import html
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

from feedscope.operators import content, lookup
from feedscope.sources import read_articles, read_fetch_ids, table_path


def page(blob):
    """(html, problem) decoded the slow, obvious way."""
    if not blob:
        return None, None
    try:
        raw = zlib.decompress(blob)
    except zlib.error:
        return None, "inflate"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "utf8"


def text(h):
    return None if h is None else " ".join(html.unescape(re.sub("<[^<]+?>", " ", h)).split())


def resolved(a):
    t = text(page(a["html_zlib"])[0])
    if t:
        return t, "html"
    if a["summary"]:
        return a["summary"], "summary"
    return None, "none"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_resolve_and_bad_blobs(spark, folder):
    rows = {a["article_id"]: a for a in pq.read_table(f"{folder}/articles.parquet").to_pylist()}
    arts = read_articles(spark, table_path(folder, "articles"))
    got = {r.article_id: (r.content, r.content_source) for r in content.resolve_content(arts).collect()}
    assert got == {i: resolved(a) for i, a in rows.items()}
    bad = {r.article_id: (r.problem, r.blob_bytes) for r in content.bad_blobs(arts).collect()}
    want = {i: (page(a["html_zlib"])[1], len(a["html_zlib"])) for i, a in rows.items() if page(a["html_zlib"])[1]}
    assert bad == want


def test_fetch(spark, folder):
    rows = {a["article_id"]: a for a in pq.read_table(f"{folder}/articles.parquet").to_pylist()}
    asked = {r["article_id"] for r in pq.read_table(f"{folder}/fetch_ids.parquet").to_pylist()}

    def when(s):
        return "" if s is None else (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")

    want = {}
    for i in asked & set(rows):
        a = rows[i]
        c, src = resolved(a)
        want[i] = (
            i, a["title"] if a["title"] is not None else "Untitled", a["feed"] if a["feed"] is not None else "Unknown Feed",
            a["author"] or "", a["url"] or "", when(a["published_s"]), when(a["read_s"]),
            "read" if a["is_read"] == 1 else "unread", "starred" if a["is_starred"] == 1 else "", c, src,
        )
    arts = read_articles(spark, table_path(folder, "articles"))
    reqs = read_fetch_ids(spark, table_path(folder, "fetch_ids"))
    got = {r.article_id: tuple(r) for r in lookup.fetch(arts, reqs).collect()}
    assert got == want


def test_search_with_content(spark, folder):
    from feedscope.operators.match import any_of, term
    from feedscope.plans.article_search import search
    from feedscope.plans.reports import search_with_content
    from feedscope.sources import library

    rows = {a["article_id"]: a for a in pq.read_table(f"{folder}/articles.parquet").to_pylist()}
    articles, docs = library(spark, folder)
    match = any_of(term("climate"), term("thing"))
    hits = [tuple(r) for r in search(articles, docs, match, k=15).collect()]
    want = [h + resolved(rows[h[0]]) for h in hits]
    got = [tuple(r) for r in search_with_content(articles, docs, match, k=15).collect()]
    assert got == want
    from feedscope.operators.docstore import read_article_store, write_article_store

    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "pages-" + os.path.basename(folder))
    write_article_store(articles, path, 8)
    stored = search_with_content(articles, docs, match, k=15, pages=read_article_store(spark, path, 8).only("html_zlib"))
    assert [tuple(r) for r in stored.collect()] == want
    assert "dynamicpruningexpression" in stored._jdf.queryExecution().executedPlan().toString()
