"""Searches that stop at the newest parts of the index return what a full search returns."""

import random

import pytest

from feedscope.operators.match import all_of, any_of, but_not, near, phrase, prefix, starts_with, term
from feedscope.operators.newest_first import read_timed, write_timed
from feedscope.operators.postings import postings
from feedscope.operators.rarest_first import document_counts, rarest_first, required_words
from feedscope.plans import jobs
from feedscope.plans.article_search import certain_postings, search

from .helpers import make_articles, make_docs

SEARCHES = [
    (term("often"), 5, 1),
    (term("often"), 60, 2),
    (all_of(term("often"), term("half")), 5, 1),
    (but_not(term("often"), term("half")), 30, 2),
    (phrase("often half"), 3, 1),
    (term("rare"), 2, 9),
    (term("often"), None, 9),
]


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    rng = random.Random(4)
    docs = [dict(search_id=i, body="often" + " half" * (i % 2) + " rare" * (i % 150 == 3)) for i in range(300)]
    articles = [
        dict(article_id=f"{i:03d}", search_id=i % 300, feed="f", published_s=None if i % 50 == 7 else rng.randrange(200),
             is_starred=i % 3, is_archived=int(i % 11 == 0))
        for i in range(330)
    ]
    articles = make_articles(spark, articles + articles[:20]).cache()
    docs = make_docs(spark, docs).cache()
    path = str(tmp_path_factory.mktemp("timed"))
    write_timed(postings(docs), articles, path, parts=8)
    return articles, docs, read_timed(spark, path)


@pytest.mark.parametrize("match, k, parts", SEARCHES)
def test_newest_parts_give_the_same_rows(library, match, k, parts):
    articles, docs, timed = library
    some, bits = certain_postings(articles, match, timed, k=k)
    assert search(articles, docs, match, k=k, postings=some, bits=bits).collect() == search(articles, docs, match, k=k).collect()
    # The search reads no more parts than it needs.
    assert some.count() == timed.newest(parts)[0].count()


def test_filters_read_on_until_enough_rows_fit(library):
    articles, docs, timed = library
    for status, feed in (("starred", "f"), ("unread", "none")):
        some, bits = certain_postings(articles, term("half"), timed, status, feed, 10)
        got = search(articles, docs, term("half"), status, feed, 10, postings=some, bits=bits).collect()
        assert got == search(articles, docs, term("half"), status, feed, 10).collect()


def test_dictionary_counts_documents(library):
    words = [term("often"), term("rare"), prefix("ra"), term("absent")]
    assert document_counts(library[2].terms, words)[1:] == [2, 2, 0]


def test_required_words():
    assert required_words(all_of(phrase("a b"), any_of(term("c"), term("d")))) == [term("a"), term("b")]
    assert required_words(but_not(near("a", prefix("b")), term("c"))) == [term("a"), prefix("b")]
    assert required_words(any_of(term("a"), term("b"))) == []


@pytest.mark.parametrize("match, narrowed", [
    (all_of(term("often"), term("rare")), True),
    (all_of(term("often"), prefix("ra"), any_of(term("half"), term("absent"))), True),
    (but_not(term("rare"), term("half")), True),
    (phrase("half rare"), True),
    (near("often", "rare"), True),
    (all_of(starts_with("^often"), term("absent")), True),
    (any_of(term("often"), term("rare")), False),
    (term("often"), False),
])
def test_the_rarest_word_narrows_the_index(library, match, narrowed):
    articles, docs, timed = library
    few = rarest_first(timed, match)
    some, bits = certain_postings(articles, match, few, k=500)
    assert search(articles, docs, match, k=500, postings=some, bits=bits).collect() == search(articles, docs, match, k=500).collect()
    # Two of the five blocks of 64 documents hold the rare word.
    assert (few.rows.count() < timed.rows.count() / 2) == narrowed


def test_no_dated_articles(spark, tmp_path):
    docs = make_docs(spark, [dict(search_id=1, body="word")])
    articles = make_articles(spark, [dict(article_id="a", search_id=1), dict(article_id="b")])
    write_timed(postings(docs), articles, str(tmp_path / "t"), parts=3)
    timed = read_timed(spark, str(tmp_path / "t"))
    assert timed.bounds == []
    some, bits = certain_postings(articles, term("word"), timed)
    assert search(articles, docs, term("word"), postings=some, bits=bits).count() == 1


def test_indexed_job_with_small_parts(spark, sf001, monkeypatch):
    monkeypatch.setattr(jobs.newest_first, "PART_BYTES", 1)
    small = jobs.timed_postings(spark, sf001, part_bytes=50_000)
    assert len(small.bounds) > 3
    monkeypatch.setattr(jobs, "timed_postings", lambda *_: small)
    for match in ("climate", "the NOT then", "thing*"):
        assert jobs.search_articles_indexed(spark, sf001, match).collect() == jobs.search_articles(spark, sf001, match).collect()
