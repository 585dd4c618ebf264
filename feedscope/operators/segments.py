"""A postings table kept in segments, so that updates write only what changed.

A segment holds the postings of some search rows and, as ``gone``, the ids of
all search rows whose postings in earlier segments no longer count. Readers see
one table: every segment's postings without the rows that a later segment voids.
When a new segment is not much smaller than the one before it, both are merged;
so sizes fall steeply from segment to segment, their number grows with the
logarithm of the table, and each row is rewritten that often at most.

Every update writes a new version: a small list of the segments that belong to
it. Readers take the newest complete list, so they never see half an update,
and an update that is run again changes nothing. Files of earlier versions stay
for readers that still use them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import schema, tables
from .postings import document_postings, sorted_postings

#: A segment stays apart while the one before it has more than this many times its rows.
MERGE_BELOW = 4
_LIST = "number int, postings string, gone string, rows long"


class Segment(NamedTuple):
    """Paths of a segment's tables (``gone`` is None if it voids nothing) and its number of postings rows."""

    postings: str
    gone: str | None
    rows: int


def _version_path(root: str, version: int) -> str:
    return f"{root}/versions/{version:08d}"


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version under ``root``; None before the first."""
    names = tables.folder_names(spark, f"{root}/versions")
    return next((int(n) for n in sorted(names, reverse=True) if tables.exists(spark, f"{root}/versions/{n}/_SUCCESS")), None)


def segments(spark: SparkSession, root: str, version: int | None = None) -> list[Segment]:
    """The segments of a version (by default the newest), oldest first."""
    version = latest_version(spark, root) if version is None else version
    if version is None:
        return []
    rows = spark.read.schema(_LIST).parquet(_version_path(root, version)).orderBy("number").collect()
    return [Segment(r["postings"], r["gone"], r["rows"]) for r in rows]


def _gone(spark: SparkSession, parts: list[Segment]) -> DataFrame | None:
    """``search_id, last``: until which of ``parts`` a search row's earlier postings are void."""
    tables_ = [
        spark.read.schema("search_id long").parquet(part.gone).withColumn("last", F.lit(number))
        for number, part in enumerate(parts)
        if part.gone
    ]
    return reduce(DataFrame.union, tables_).groupBy("search_id").agg(F.max("last").alias("last")) if tables_ else None


def merged(spark: SparkSession, parts: list[Segment]) -> DataFrame:
    """The postings of ``parts`` (oldest first) as one table."""
    if not parts:
        return spark.createDataFrame([], schema.POSTINGS)
    rows = [tables.read_postings(spark, part.postings).withColumn("number", F.lit(i)) for i, part in enumerate(parts)]
    whole = reduce(DataFrame.union, rows)
    gone = _gone(spark, parts[1:])
    if gone is not None:
        # Numbers in `gone` start at the second part: earlier ones are at most `last`.
        void = (whole["search_id"] == gone["search_id"]) & (whole["number"] <= gone["last"])
        whole = whole.join(gone, void, "left_anti")
    return whole.drop("number")


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    """The newest version as a postings table."""
    return merged(spark, segments(spark, root))


def _write(spark: SparkSession, root: str, postings: DataFrame, gone: DataFrame | None) -> Segment:
    path = f"{root}/segments/{uuid.uuid4().hex}"
    sorted_postings(postings).write.parquet(f"{path}/postings")
    if gone is not None:
        gone.select("search_id").distinct().write.parquet(f"{path}/gone")
    rows = tables.read_postings(spark, f"{path}/postings").count()
    return Segment(f"{path}/postings", None if gone is None else f"{path}/gone", rows)


def _publish(spark: SparkSession, root: str, version: int, parts: list[Segment]) -> None:
    # Fails if another update has published this version in the meantime.
    rows = [(number, *part) for number, part in enumerate(parts)]
    spark.createDataFrame(rows, _LIST).coalesce(1).write.parquet(_version_path(root, version))


def start(spark: SparkSession, root: str, postings_path: str) -> None:
    """Begin with a written postings table as the only segment; it stays where it is."""
    if latest_version(spark, root) is None:
        rows = tables.read_postings(spark, postings_path).count()
        _publish(spark, root, 0, [Segment(postings_path, None, rows)])


def add_segment(
    spark: SparkSession, root: str, docs: DataFrame, gone: DataFrame | None = None, version: int | None = None
) -> None:
    """Index ``docs`` in a new version and void the earlier postings of the search rows in ``gone``.

    Name the ``version`` if this update may be repeated: it is left out when that
    version or a later one is complete.
    """
    latest = latest_version(spark, root)
    latest = -1 if latest is None else latest
    version = latest + 1 if version is None else version
    if version <= latest:
        return
    parts = [*segments(spark, root), _write(spark, root, document_postings(docs), gone)]
    while len(parts) > 1 and parts[-1].rows * MERGE_BELOW >= parts[-2].rows:
        *parts, one, two = parts
        # What the merged segment voids matters only while there are earlier ones.
        void = _gone(spark, [one, two]) if parts else None
        parts.append(_write(spark, root, merged(spark, [one, two]), void))
    _publish(spark, root, version, parts)
