"""Typed search requests: the language, and many requests at once against one search each."""

import collections
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedscope.operators import postings as index
from feedscope.operators.match import all_of, any_of, but_not, phrase, prefix, term
from feedscope.operators.query_text import Request, match_of, parse_request, parse_search
from feedscope.operators.records import article_records
from feedscope.plans import jobs, requests
from feedscope.sources import sinks

from .helpers import make_articles, make_docs


@pytest.mark.parametrize("text, want", [
    (None, Request("articles", "all", "", "")),
    (" *\t", Request("articles", "all", "", "")),
    ('feed:"A b" feed:c\tx  y', Request("articles", "all", "c", "x y")),
    ('a feed:"The  Log" status:read status:unread', Request("articles", "unread", "The  Log", "a")),
    ("feed:A_b: status:old type:pods x", Request("articles", "all", "A_b:", "x")),
    ("type:stats type:feeds status:read the", Request("feeds", "all", "", "")),
    ("Status:read xfeed:y", Request("articles", "all", "", "Status:read xfeed:y")),
])
def test_directives(text, want):
    assert parse_request(text) == want


@pytest.mark.parametrize("text, want", [
    ("a b NOT c OR d AND e", any_of(but_not(all_of(term("a"), term("b")), term("c")), all_of(term("d"), term("e")))),
    ("a NOT b NOT c", but_not(but_not(term("a"), term("b")), term("c"))),
    ("a AND (b OR c)", all_of(term("a"), any_of(term("b"), term("c")))),
    ('"x ""y"" z" * w', all_of(prefix("x y z"), term("w"))),
    ("and not x86_64 straße", all_of(all_of(all_of(term("and"), term("not")), phrase("x86 64")), term("straße"))),
])
def test_searches(text, want):
    assert match_of(text) == want


@pytest.mark.parametrize("text", [
    "OR a", "a AND", "a AND OR b", "()", "(a", "a)", "(a) b", "a (b)", '"a', "a:b", "don't", "* a", "a * *", "(a) *", "a + b",
])
def test_searches_that_are_not_well_formed(text):
    with pytest.raises(ValueError):
        parse_search(text)


def test_deep_parentheses():
    assert len(parse_search("(" * 50_000 + "a" + ")" * 50_000)[1]) == 1


def one_by_one(spark, base, k):
    """Every request on its own, by the jobs for a single search."""
    for row in spark.read.parquet(f"{base}/search_requests.parquet").collect():
        asked = parse_request(row["query"])
        try:
            if asked.kind == "feeds":
                found = jobs.feed_records(spark, base, k)
            elif asked.kind == "stats":
                found = jobs.stats_record(spark, base)
            else:
                found = article_records(jobs.search_articles(spark, base, asked.search, asked.status, asked.feed, k))
        except ValueError:
            continue
        for position, record in enumerate(found.collect(), 1):
            yield (row["request_id"], position, *record)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_many_requests_equal_single_searches(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = collections.Counter(map(tuple, jobs.search_query_text(spark, base, k=3).collect()))
    assert got == collections.Counter(one_by_one(spark, base, 3)) and got


def test_phrases_prefixes_and_feeds(spark, tmp_path):
    docs = make_docs(spark, [
        dict(search_id=1, title="new york", body="york new york times"), dict(search_id=2, title="new", body="york timer"),
        dict(search_id=3, body="times new"), dict(search_id=4, body=None),
    ])
    articles = make_articles(spark, [
        *[dict(article_id=str(i), search_id=i, published_s=i, feed=f"f{i % 2}", is_starred=i % 2) for i in (1, 2, 3, 4)] * 2,
        dict(article_id="5", search_id=1, is_archived=1), dict(article_id="6", search_id=9), dict(article_id="7"),
    ])
    texts = [
        '"new york"', '"york ti" *', "new york", "ti* NOT timer", "new feed:f1", "new status:starred feed:f0", '"..."',
        'new NOT "..."', "(new OR", None, 'new NOT (york OR "times new")', "york NOT york",
    ]
    asked = spark.createDataFrame([Row(request_id=i, query=t) for i, t in enumerate(texts)])
    sinks.write_postings(index.postings(docs), str(tmp_path / "p"))
    parsed = requests.parse_requests(asked)
    got = requests.answer_requests(articles, spark.read.parquet(str(tmp_path / "p")), asked).orderBy("request_id", "position")
    found = collections.defaultdict(str)
    for r in got.collect():
        found[r.request_id] += r.id
    assert dict(found) == {0: "1", 1: "21", 2: "21", 3: "31", 4: "31", 7: "321"}
    bad = requests.invalid_requests(asked, parsed).select("request_id", "query").collect()
    assert [tuple(r) for r in bad] == [(8, "(new OR")]


def scans(df, table):
    return df._jdf.queryExecution().optimizedPlan().toString().count(table)


def test_scans_do_not_grow_with_requests(spark, tmp_path):
    sinks.write_postings(index.postings(make_docs(spark, [dict(search_id=1, body="a b c")])), str(tmp_path / "terms"))
    postings = spark.read.parquet(str(tmp_path / "terms"))

    def plan_size(texts):
        asked = spark.createDataFrame([Row(request_id=i, query=t) for i, t in enumerate(texts)])
        parsed = sinks.stored(requests.parse_requests(asked), "parsed").where(F.col("search") != "")
        found = requests.matching_docs(postings, parsed)
        return scans(found, "term#"), found.count()

    few, many = plan_size(["a", "b*"]), plan_size([f"a {w}* OR w{i}" for i, w in enumerate("abc" * 50)])
    assert few[0] == many[0] and (few[1], many[1]) == (2, 150)


@pytest.mark.parametrize("match", ["", "*"])
def test_every_search_job_lists_recent_reads_for_an_empty_search(spark, sf001, match):
    want = jobs.recent_reads(spark, sf001).collect()
    for job in (jobs.search_articles, jobs.search_articles_indexed):
        assert job(spark, sf001, match).collect() == want
    with_content = jobs.search_with_content(spark, sf001, match)
    assert with_content.drop("content", "content_source").collect() == want
    assert {r.content_source for r in with_content.collect()} <= {"html", "summary", "none"}
    feed = next(r.feed for r in want if r.feed)
    assert jobs.search_by_feed(spark, sf001, feed, match).collect() == jobs.recent_reads(spark, sf001, feed=feed).collect()
    counts = jobs.match_counts_by_feed(spark, sf001, match).collect()
    listed = collections.Counter(r.feed for r in jobs.recent_reads(spark, sf001, k=None).collect() if r.feed)
    assert {r.feed: r.matching_articles for r in counts} == dict(listed)
