"""Runnable streaming jobs over a folder of library tables.

Each job streams the table files, runs until everything available has been
processed (``availableNow``) and returns the result table it keeps. Run again
with the same ``out``, it resumes from its checkpoint: rows already counted are
not counted twice. Without ``out``, each run starts anew in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.segments import read_segments
from ..plans.jobs import default_match, output_dir
from ..sources import schema, tables
from . import incremental


#: Bytes of table files in a micro-batch, about; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30
#: The same for postings, which keep no state: every batch is a segment, to be merged with others later.
POSTINGS_BATCH_BYTES = 16 << 30


def _stream(spark: SparkSession, base_dir: str, name: str, struct, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a table's files, oldest first, ``batch_bytes`` of them per micro-batch.

    Every batch visits all of the query's state, so the size of a batch is set in bytes:
    a table in many small files takes no more batches than one in a few large files.

    A table is a folder of Parquet files, or a single ``<name>.parquet`` file,
    which the file source reads by listing its folder with a name filter.
    """
    path = tables.table_path(base_dir, name)
    reader = spark.readStream.schema(struct).option("maxBytesPerTrigger", batch_bytes)
    if tables.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_counts_stream(spark, base_dir, out=None):
    """Per-feed counts kept current while articles stream in."""
    root = out or output_dir(spark, "feed_counts_stream")
    arts = _stream(spark, base_dir, "articles", schema.ARTICLES)
    _run(incremental.feed_counts_query(arts, f"{root}/table", f"{root}/checkpoint"))
    return incremental.read_newest(spark, f"{root}/table")


def library_stats_stream(spark, base_dir, out=None):
    """Library statistics kept current while articles stream in."""
    root = out or output_dir(spark, "library_stats_stream")
    arts = _stream(spark, base_dir, "articles", schema.ARTICLES)
    _run(incremental.library_stats_query(arts, f"{root}/table", f"{root}/checkpoint"))
    return incremental.read_newest(spark, f"{root}/table")


def postings_stream(spark, base_dir, out=None):
    """The postings table extended as search documents stream in."""
    root = out or output_dir(spark, "postings_stream")
    docs = _stream(spark, base_dir, "search_docs", schema.SEARCH_DOCS, POSTINGS_BATCH_BYTES)
    _run(incremental.postings_query(docs, f"{root}/table", f"{root}/checkpoint"))
    return read_segments(spark, f"{root}/table")


def search_alerts_stream(spark, base_dir, match=None, status="all", out=None):
    """A standing search reporting each matching live article once."""
    root = out or output_dir(spark, "search_alerts_stream")
    arts = _stream(spark, base_dir, "articles", schema.ARTICLES)
    docs = _stream(spark, base_dir, "search_docs", schema.SEARCH_DOCS)
    _run(
        incremental.search_alerts_query(
            arts, docs, match or default_match(), f"{root}/table", f"{root}/checkpoint", status
        )
    )
    return spark.read.schema("article_id string, feed string, title string, published string").parquet(
        f"{root}/table"
    )
