"""Results that must hold over several runs, and checks that no plan may skip."""

import pytest

from feedscope.functions.text import tokenize_text, tokens
from feedscope.operators.content import derive_search_docs
from feedscope.operators.match import all_of, any_of, term
from feedscope.plans import jobs
from feedscope.streaming import jobs as stream_jobs

from .helpers import make_articles


def test_earlier_postings_stay_readable(spark, sf001):
    first = jobs.build_postings(spark, sf001)
    rows = first.count()
    assert jobs.build_postings(spark, sf001).count() == rows
    assert first.count() == rows


def test_standing_searches_do_not_share_state(spark, sf001):
    for match in (term("climate"), term("the")):
        want = {r.article_id for r in jobs.search_articles(spark, sf001, match, k=None).collect()}
        got = {r.article_id for r in stream_jobs.search_alerts_stream(spark, sf001, match).collect()}
        assert got == want


@pytest.mark.parametrize("read", [lambda d: d.count(), lambda d: d.select("search_id", "body").collect()])
def test_shared_search_id_always_fails(spark, read):
    articles = make_articles(spark, [dict(article_id=i, search_id=7, summary=i) for i in ("A", "B")])
    with pytest.raises(Exception, match="shared by several articles"):
        read(derive_search_docs(articles))


def test_case_alone_never_separates_tokens(spark):
    df = spark.createDataFrame([("ΟΔΟΣ.Α",), ("Å",)], "t string")
    got = [r[0] for r in df.select(tokens(df.t)).collect()]
    assert got == [tokenize_text("ΟΔΟΣ") + tokenize_text("Α"), ["a"]]
    assert tokenize_text("Å") == ["a"]


def test_equal_phrases_count_once():
    alpha, beta, gamma = term("alpha"), term("beta"), term("gamma")
    assert len(any_of(alpha, all_of(alpha, gamma), beta).hit_phrases()) == 3
