"""Near, phrases and snippets on texts with very many hits, and against brute force on random ones."""

import random
import time

import pytest
from pyspark.sql import functions as F

from feedscope.functions.snippet import snippet
from feedscope.operators.match import any_of, index_ids, near, phrase, scan_ids, term
from feedscope.operators.postings import postings

from .helpers import ids, make_docs
from .test_search_bruteforce import selects
from .test_search_bruteforce import snippet as expected_snippet


@pytest.fixture(scope="module")
def random_docs(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("aabbcdefghijkl") for _ in range(rng.choice((3, 20, 33, 90)))) for _ in range(150)]
    return texts, make_docs(spark, [dict(search_id=i, body=t) for i, t in enumerate(texts)]).cache()


def test_near_of_phrases_of_several_lengths(random_docs):
    texts, docs = random_docs
    index = postings(docs).cache()
    for match in (near("a b", "c", distance=1), near("a", "b a b", "d", distance=3), near("c", "c", distance=0)):
        want = [i for i, t in enumerate(texts) if selects(match, {"title": [], "author": [], "feed": [], "body": t.split()})]
        assert ids(scan_ids(docs, match)) == ids(index_ids(index, match)) == want and want


def test_windows_on_random_texts(random_docs):
    texts, docs = random_docs
    for match in (any_of(term("a"), term("b")), any_of(phrase("a b"), phrase("b a b"), term("e"))):
        phrases = match.hit_phrases()
        got = docs.select("search_id", snippet(F.col("body"), phrases).alias("s")).collect()
        assert {r.search_id: r.s for r in got} == {i: expected_snippet(t, phrases) for i, t in enumerate(texts)}


def test_a_hundred_thousand_hits_take_seconds(spark):
    docs = make_docs(spark, [dict(search_id=1, body="x " * 40_000 + "a b " * 60_000)]).cache()
    index = postings(docs).cache()
    assert index.count() == 3
    start = time.perf_counter()
    match = near("a b", "x", "b a", distance=1)
    assert ids(index_ids(index, phrase("a b a"))) == ids(index_ids(index, match)) == ids(scan_ids(docs, match)) == [1]
    assert docs.select(snippet(F.col("body"), any_of(term("a"), term("b")).hit_phrases())).first()[0].startswith("...[a b a")
    assert time.perf_counter() - start < 40
