"""Postings in segments against postings built anew, on small made-up rows."""

import random

from feedscope.operators import segments
from feedscope.operators.postings import postings
from feedscope.operators.segments import add_segment, read_segments
from feedscope.plans import jobs

from .helpers import make_docs


def rows(df):
    return sorted((r.term, r.search_id, r.field, tuple(r.positions)) for r in df.collect())


def test_updates_equal_a_new_build(spark, tmp_path):
    rng = random.Random(2)
    root = str(tmp_path)

    def text(size):
        return " ".join(rng.choice("abcdefgh") for _ in range(size))

    docs = {i: text(40) for i in range(200)}

    def table(some):
        return make_docs(spark, [dict(search_id=i, body=body) for i, body in some.items()])

    assert read_segments(spark, root).count() == 0
    add_segment(spark, root, table(docs))
    sizes = []
    for step in range(6):
        changed = {rng.randrange(260): text(rng.choice((0, 5, 60))) for _ in range(12)}
        deleted = {i: None for i in rng.sample(range(260), 3)}
        docs = {i: body for i, body in (docs | changed).items() if i not in deleted}
        kept = {i: body for i, body in changed.items() if i not in deleted}
        add_segment(spark, root, table(kept), gone=table(changed | deleted), version=step + 1)
        # The same update again is left out.
        add_segment(spark, root, table({}), gone=table(docs), version=step + 1)
        assert rows(read_segments(spark, root)) == rows(postings(table(docs)))
        sizes.append([s.rows for s in segments.segments(spark, root)])
    assert all(a > segments.MERGE_BELOW * b for some in sizes for a, b in zip(some, some[1:]))
    assert max(map(len, sizes)) > 1
    # The large segment is not written again by small updates.
    assert len({some[0] for some in sizes[:3]}) == 1


def test_refresh_tokenizes_only_changed_rows(spark, sf001, monkeypatch):
    jobs.postings_path(spark, sf001)
    indexed = []
    build = segments.document_postings
    monkeypatch.setattr(segments, "document_postings", lambda docs: indexed.append(docs.count()) or build(docs))
    monkeypatch.setattr(jobs.index, "postings", None)
    assert jobs.postings_refresh(spark, sf001).count() > 0
    changes = spark.read.parquet(f"{sf001}/article_changes.parquet").count()
    assert len(indexed) == 1 and 0 < indexed[0] < changes
