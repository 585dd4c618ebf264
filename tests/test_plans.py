"""The physical plans keep the properties the design relies on."""

import pytest

from feedscope.operators.match import but_not, term
from feedscope.operators.postings import postings
from feedscope.plans.article_search import search
from feedscope.sources import sinks, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def lib(spark, sf001):
    return tables.library(spark, sf001)


def test_search_prunes_blob_pushes_filters_and_uses_top_k(lib):
    arts, docs = lib
    df = search(arts, docs, but_not(term("thing"), term("then")), status="starred", k=5)
    text = plan(df)
    assert "html_zlib" not in text
    assert "PushedFilters: [IsNotNull(is_archived), IsNotNull(is_starred), EqualTo(is_archived,0), EqualTo(is_starred,1)" in text
    assert "TakeOrderedAndProject" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_index_lookup_reaches_the_parquet_scan(spark, lib, tmp_path):
    _, docs = lib
    path = str(tmp_path / "postings")
    sinks.write_postings(postings(docs), path)
    post = tables.read_postings(spark, path)
    df = term("climate").ids(post)
    assert "EqualTo(term,climate)" in plan(df)


def test_indexed_search_reads_neither_text_nor_all_buckets(spark, lib, tmp_path):
    from feedscope.operators.docstore import read_store, write_store
    from feedscope.operators.match import any_of

    arts, docs = lib
    post_path, store_path = str(tmp_path / "p"), str(tmp_path / "s")
    sinks.write_postings(postings(docs), post_path)
    write_store(docs, store_path, 16)
    df = search(
        arts, docs, any_of(term("climate"), term("thing")), k=5,
        postings=tables.read_postings(spark, post_path), store=read_store(spark, store_path, 16),
    )
    df.collect()
    text = plan(df)
    assert "dynamicpruningexpression" in text
    assert "search_docs.parquet" not in text


def test_only_returned_rows_carry_summaries(lib):
    from feedscope.plans.article_search import recent_reads, result_count

    arts, docs = lib
    assert "summary" not in plan(result_count(arts, docs, term("climate")))
    assert "summary" not in plan(result_count(arts, docs, None))
    for df in (search(arts, docs, term("climate")), recent_reads(arts)):
        # Below the inner top-k, which has the ids ranked, no summary is read.
        ranking = plan(df).rsplit("TakeOrderedAndProject", 1)[1]
        assert "summary" not in ranking.split("FileScan")[1]
