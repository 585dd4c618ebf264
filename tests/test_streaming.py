import pyarrow.parquet as pq
import pytest

from feedscope.operators import aggregates
from feedscope.operators.match import term
from feedscope.operators.postings import postings
from feedscope.operators.segments import read_segments
from feedscope.plans.article_search import matching_articles
from feedscope.sources import schema, tables
from feedscope.streaming import incremental, jobs


def _split(src: str, folder, parts: int, extra=None):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), folder / f"part-{i:03d}.parquet")
    return table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_feed_counts_and_stats_stream_with_restart(spark, sf001, tmp_path):
    src = tmp_path / "in"
    table = _split(f"{sf001}/articles.parquet", src, 4)
    stream = spark.readStream.schema(schema.ARTICLES).option("maxFilesPerTrigger", 1).parquet(str(src))
    q1 = incremental.feed_counts_query(stream, str(tmp_path / "fc"), str(tmp_path / "fc_ck"))
    q2 = incremental.library_stats_query(stream, str(tmp_path / "ls"), str(tmp_path / "ls_ck"))
    q1.awaitTermination()
    q2.awaitTermination()
    # Copies of already counted rows arrive later, after a restart.
    pq.write_table(table.slice(0, 50), src / "part-999.parquet")
    stream = spark.readStream.schema(schema.ARTICLES).option("maxFilesPerTrigger", 1).parquet(str(src))
    incremental.feed_counts_query(stream, str(tmp_path / "fc"), str(tmp_path / "fc_ck")).awaitTermination()
    incremental.library_stats_query(stream, str(tmp_path / "ls"), str(tmp_path / "ls_ck")).awaitTermination()
    batch = tables.read_articles(spark, f"{sf001}/articles.parquet")
    assert _sorted(incremental.read_newest(spark, str(tmp_path / "fc"))) == _sorted(aggregates.feed_counts(batch))
    assert _sorted(incremental.read_newest(spark, str(tmp_path / "ls"))) == _sorted(aggregates.library_stats(batch))


def test_postings_stream_replay_leaves_one_copy(spark, sf001, tmp_path):
    src = tmp_path / "docs"
    _split(f"{sf001}/search_docs.parquet", src, 3)
    for _ in range(2):
        stream = spark.readStream.schema(schema.SEARCH_DOCS).option("maxFilesPerTrigger", 1).parquet(str(src))
        incremental.postings_query(stream, str(tmp_path / "post"), str(tmp_path / "post_ck")).awaitTermination()
    got = read_segments(spark, str(tmp_path / "post"))
    want = postings(tables.read_search_docs(spark, f"{sf001}/search_docs.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_alerts_any_arrival_order(spark, sf001, tmp_path):
    arts_dir, docs_dir = tmp_path / "a", tmp_path / "d"
    _split(f"{sf001}/articles.parquet", arts_dir, 3)
    _split(f"{sf001}/search_docs.parquet", docs_dir, 2)
    arts = spark.readStream.schema(schema.ARTICLES).option("maxFilesPerTrigger", 1).parquet(str(arts_dir))
    docs = spark.readStream.schema(schema.SEARCH_DOCS).option("maxFilesPerTrigger", 1).parquet(str(docs_dir))
    match = term("climate")
    incremental.search_alerts_query(arts, docs, match, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    got = sorted(r.article_id for r in spark.read.parquet(str(tmp_path / "out")).collect())
    batch = matching_articles(
        tables.read_articles(spark, f"{sf001}/articles.parquet"),
        tables.read_search_docs(spark, f"{sf001}/search_docs.parquet"),
        match,
    )
    assert got == sorted(r.article_id for r in batch.collect())
    assert len(got) == len(set(got))
    # After a restart, late copies of articles already reported add nothing.
    pq.write_table(pq.read_table(f"{sf001}/articles.parquet"), arts_dir / "part-999.parquet")
    arts = spark.readStream.schema(schema.ARTICLES).option("maxFilesPerTrigger", 1).parquet(str(arts_dir))
    docs = spark.readStream.schema(schema.SEARCH_DOCS).option("maxFilesPerTrigger", 1).parquet(str(docs_dir))
    incremental.search_alerts_query(arts, docs, match, str(tmp_path / "out"), str(tmp_path / "ck")).awaitTermination()
    again = sorted(r.article_id for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert again == got


@pytest.mark.parametrize(
    "job", ["feed_counts_stream", "search_alerts_stream", "library_stats_stream", "postings_stream"]
)
def test_many_small_files_share_a_batch(spark, sf001, tmp_path, job):
    for name in ("articles", "search_docs"):
        _split(f"{sf001}/{name}.parquet", tmp_path / "in" / f"{name}.parquet", 4)
    whole = _sorted(getattr(jobs, job)(spark, sf001))
    assert _sorted(getattr(jobs, job)(spark, str(tmp_path / "in"), out=str(tmp_path / "out"))) == whole
    batches = [p for p in (tmp_path / "out" / "checkpoint" / "commits").iterdir() if p.name.isdigit()]
    assert len(batches) == 1


def test_search_rows_are_dealt_out_before_they_are_matched(spark, sf001, tmp_path):
    arts, docs = (jobs._stream(spark, sf001, *t) for t in (("articles", schema.ARTICLES), ("search_docs", schema.SEARCH_DOCS)))
    query = incremental.search_alerts_query(arts, docs, term("climate"), str(tmp_path / "out"), str(tmp_path / "ck"))
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    # What follows the match in the plan runs before it: one task reads the file, but all tasks match.
    assert "Exchange hashpartitioning(search_id" in plan[plan.index("exists(array(struct("):]
