"""Refreshed content, edits since reading, repaired search rows and page links, row by row in Python."""

import datetime as dt
import os
import re
import zlib

import pyarrow.parquet as pq
import pytest

from feedscope.operators import changes as later
from feedscope.plans import jobs
from feedscope.sources import sinks

from .helpers import make_articles, make_docs
from .test_changes import make_changes
from .test_content_bruteforce import resolved


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def load(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def saves_by_article(folder):
    found = {}
    for save in sorted(load(folder, "article_changes"), key=lambda r: (r["changed_s"], r["change_id"])):
        found.setdefault(save["article_id"], []).append(save)
    return found


def test_content_refresh(spark, folder):
    now = {a["article_id"]: a for a in load(folder, "articles")}
    for article_id, saves in saves_by_article(folder).items():
        now[article_id] = saves[-1]
    want = {(i, *resolved(a)) for i, a in now.items() if a.get("is_deleted") != 1}
    got = [tuple(r) for r in jobs.content_refresh(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_only_changed_pages_are_extracted(spark, monkeypatch):
    page = zlib.compress(b"<p>text")
    articles = make_articles(spark, [dict(article_id=i, html_zlib=page if i < "c" else None, summary="s") for i in "abcd"])
    written = spark.createDataFrame(
        [("a", "kept", "html"), ("b", "kept", "html"), ("c", "s", "summary"), ("d", "s", "summary")],
        "article_id string, content string, content_source string",
    )
    saves = make_changes(spark, [
        dict(change_id=1, changed_s=1, article_id="a", html_zlib=page, summary="new"),
        dict(change_id=2, changed_s=1, article_id="b", html_zlib=b"broken", summary="new"),
        dict(change_id=3, changed_s=1, article_id="c", summary="new"),
        dict(change_id=4, changed_s=1, article_id="e", summary=None),
        dict(change_id=5, changed_s=1, article_id="d", is_deleted=1),
    ])
    got = {tuple(r) for r in later.refresh_content(written, articles, saves).collect()}
    assert got == {("a", "kept", "html"), ("b", "new", "summary"), ("c", "new", "summary"), ("e", None, "none")}


def edited(folder):
    stored = {a["article_id"]: a for a in load(folder, "articles")}
    for article_id, saves in saves_by_article(folder).items():
        last = saves[-1]
        if last["is_deleted"] == 1 or last["is_archived"] != 0 or last["is_read"] != 1 or last["read_s"] is None:
            continue
        versions = [s for s in saves if s["is_deleted"] != 1]
        seen = [s for s in versions if s["changed_s"] <= last["read_s"]]
        old = seen[-1] if seen else stored.get(article_id, versions[0])
        was, now = (old["title"], resolved(old)[0]), (last["title"], resolved(last)[0])
        if was != now:
            read = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=last["read_s"])
            yield article_id, read.strftime("%Y-%m-%d %H:%M:%S"), was[0], now[0], was[1], now[1]


def test_edited_since_read(spark, folder):
    assert sorted(map(tuple, jobs.edited_since_read(spark, folder).collect()), key=repr) == sorted(edited(folder), key=repr)


def test_versions_read(spark):
    articles = make_articles(spark, [dict(article_id=i, title="v0") for i in "abcd"])
    read = dict(is_read=1, is_archived=0, read_s=50)
    saves = make_changes(spark, [
        dict(change_id=1, changed_s=40, article_id="a", title="v1", **read),
        dict(change_id=2, changed_s=60, article_id="a", title="v2", **read),
        dict(change_id=3, changed_s=60, article_id="b", title="v1", **read),
        dict(change_id=4, changed_s=60, article_id="c", title="v1", **read),
        dict(change_id=5, changed_s=70, article_id="c", title="v0", **read),
        dict(change_id=6, changed_s=60, article_id="d", title="v1", is_read=0, is_archived=0, read_s=50),
        dict(change_id=7, changed_s=60, article_id="new", title="v1", **read),
        dict(change_id=8, changed_s=70, article_id="new", title="v2", **read),
    ])
    got = {(r.article_id, r.old_title, r.title) for r in later.edited_since_read(articles, saves).collect()}
    assert got == {("a", "v1", "v2"), ("b", "v0", "v1"), ("new", "v1", "v2")}


def test_repair_brings_both_tables_in_line(spark, folder):
    stored = {a["article_id"]: a for a in load(folder, "articles")}
    bodies = {d["search_id"]: d["body"] for d in load(folder, "search_docs")}
    path = jobs.output_dir(spark, "repair")
    got = {r.article_id: r for r in jobs.repair_search_docs(spark, folder, path).collect()}
    assert got.keys() == stored.keys()
    for article_id, a in stored.items():
        r = got[article_id]
        assert (r.title, r.author, r.feed) == (a["title"], a["author"], a["feed"])
        assert r.body == (bodies[a["search_id"]] if a["search_id"] in bodies else resolved(a)[0])
        assert r.search_id == a["search_id"] if a["search_id"] is not None else r.search_id not in bodies
    assert len({r.search_id for r in got.values()}) == len(got)
    assert jobs.unsearchable_articles(spark, path).count() == jobs.orphan_search_docs(spark, path).count() == 0
    again = {tuple(r) for r in jobs.repair_search_docs(spark, path).collect()}
    assert again == {tuple(r) for r in got.values()}


def test_shared_search_ids_go_to_the_first_article(spark):
    base = sinks.shared_dir(spark, "shared-ids")
    make_articles(spark, [dict(article_id=i, search_id=5, title=i) for i in "ba"]).write.parquet(f"{base}/articles.parquet")
    make_docs(spark, [dict(search_id=5, body="x"), dict(search_id=9)]).write.parquet(f"{base}/search_docs.parquet")
    got = {r.article_id: (r.search_id, r.body) for r in jobs.repair_search_docs(spark, base).collect()}
    assert got["a"] == (5, "x") and got["b"][0] > 9 and got["b"][1] == "x"
