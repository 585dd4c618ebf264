import json
import zlib

import pytest

from feedscope.functions.html import inflate_bytes, text_of_html
from feedscope.operators import content, lookup, records
from feedscope.plans.reports import export_json
from tests.helpers import make_articles


def z(text: str) -> bytes:
    return zlib.compress(text.encode("utf-8"))


def test_text_rules():
    assert text_of_html("<p>a&nbsp;b</p><script>x=1</script>&lt;i&gt;") == "a b x=1 <i>"
    assert text_of_html("<b>x</b>\x1c　y&#8217;s &copy;") == "x y’s ©"
    assert text_of_html("a < b > c") == "a c"
    assert text_of_html("<<>>") == "<"


def test_inflate_failures():
    assert inflate_bytes(None) == (None, None)
    assert inflate_bytes(b"") == (None, None)
    assert inflate_bytes(b"not zlib at all") == (None, "inflate")
    assert inflate_bytes(z("hello world")[:-4]) == (None, "inflate")
    assert inflate_bytes(zlib.compress(b"\xff\xfe bad")) == (None, "utf8")
    assert inflate_bytes(z("ok")) == ("ok", None)


@pytest.fixture(scope="module")
def arts(spark):
    return make_articles(spark, [
        {"article_id": "good", "html_zlib": z("<p>Hello&amp;bye</p>"), "summary": "sum", "title": None, "search_id": 1},
        {"article_id": "tags", "html_zlib": z("<div><br/></div>"), "summary": "only summary", "search_id": 2},
        {"article_id": "trunc", "html_zlib": z("<p>long enough text</p>")[:-3], "summary": "   ", "search_id": 3},
        {"article_id": "latin", "html_zlib": zlib.compress("<p>caf\xe9</p>".encode("latin-1")), "summary": "", "search_id": 4},
        {"article_id": "empty", "html_zlib": b"", "summary": None, "is_archived": 1},
        {"article_id": "none", "html_zlib": None, "summary": "<b>s</b>", "author": "Ann", "url": "http://x"},
        {"article_id": "Good ", "html_zlib": None, "summary": None},
    ])


def test_resolve_content(arts):
    got = {r.article_id: (r.content, r.content_source) for r in content.resolve_content(arts).collect()}
    assert got["good"] == ("Hello&bye", "html")
    assert got["tags"] == ("only summary", "summary")
    assert got["trunc"] == ("   ", "summary")
    assert got["latin"] == (None, "none")
    assert got["empty"] == (None, "none")
    assert got["none"] == ("<b>s</b>", "summary")


def test_source_counts_include_zero_rows(spark, arts):
    counts = {r.content_source: r.articles for r in content.content_source_counts(arts).collect()}
    assert counts == {"html": 1, "summary": 3, "none": 3}
    only_html = make_articles(spark, [{"article_id": "x", "html_zlib": z("<p>x</p>")}])
    assert {r.content_source: r.articles for r in content.content_source_counts(only_html).collect()} == {
        "html": 1, "summary": 0, "none": 0,
    }


def test_bad_blobs(arts):
    got = {r.article_id: (r.problem, r.blob_bytes) for r in content.bad_blobs(arts).collect()}
    assert set(got) == {"trunc", "latin"}
    assert got["trunc"][0] == "inflate" and got["latin"][0] == "utf8"


def test_derive_search_docs(spark, arts):
    docs = {r.search_id: r for r in content.derive_search_docs(arts).collect()}
    assert docs[1].body == "Hello&bye" and docs[2].body == "only summary" and docs[4].body is None
    clash = make_articles(spark, [{"article_id": "a", "search_id": 9}, {"article_id": "b", "search_id": 9}])
    with pytest.raises(Exception, match="shared by several articles"):
        content.derive_search_docs(clash).collect()


def test_fetch_is_exact_and_reports_misses(spark, arts):
    requests = spark.createDataFrame(
        [(1, "good", 0), (2, "good", 0), (3, "GOOD", 0), (4, " good", 0), (5, None, 0), (6, "", 0), (7, "empty", 0), (8, None, 0)],
        "request_id long, article_id string, requested_s long",
    )
    fetched = {r.article_id: r for r in lookup.fetch(arts, requests).collect()}
    assert set(fetched) == {"good", "empty"}
    g = fetched["good"]
    assert (g.title, g.feed, g.author, g.url, g.published, g.read_date) == ("Untitled", "Unknown Feed", "", "", "", "")
    misses = {r.article_id: (r.requests, r.first_request_id) for r in lookup.missing_ids(arts, requests).collect()}
    assert misses == {"GOOD": (1, 3), " good": (1, 4), None: (2, 5), "": (1, 6)}


def test_documents(spark, arts):
    requests = spark.createDataFrame([(1, "none", 0), (2, "empty", 0), (3, "good", 0)], "request_id long, article_id string, requested_s long")
    docs = {r.article_id: r.document for r in records.documents(lookup.fetch(arts, requests)).collect()}
    assert docs["none"] == (
        "Article: Untitled\n\nFeed: Unknown Feed\nAuthor: Ann\nPublished: \nStatus: unread\nURL: http://x\n"
        "\n--- Content ---\n\n[Summary only - full HTML content not available]\n\n<b>s</b>"
    )
    assert docs["empty"].endswith("--- Content ---\n\n[No content available]")
    assert docs["good"].endswith("--- Content ---\n\nHello&bye")


def test_export_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None, "é")], "article_id string, title string, feed string")
    back = export_json(df, str(tmp_path / "out"))
    assert back.collect() == df.collect()
    lines = [json.loads(line) for p in (tmp_path / "out").glob("part-*") for line in p.read_text("utf-8").splitlines()]
    assert lines == [{"article_id": "a", "title": None, "feed": "é"}]
    raw = "".join(p.read_text("utf-8") for p in (tmp_path / "out").glob("part-*"))
    assert '"title":null' in raw and "é" in raw
