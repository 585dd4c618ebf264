"""Scalar column expressions used to present articles."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=256)
def _build(context: int, builder, args: tuple) -> Column:
    return builder(*args)


def cached_column(builder, *args) -> Column:
    """``builder(*args)``, built once per Spark context and argument tuple.

    Large expressions (snippets, match predicates) take hundreds of calls
    into the JVM to assemble; an unresolved Column can be reused by any
    number of queries, so repeated searches skip that work. ``args`` must
    be hashable.
    """
    return _build(id(SparkContext._active_spark_context), builder, args)



def utc_text(seconds: Column) -> Column:
    """Unix seconds as ``YYYY-MM-DD HH:MM:SS`` in UTC; NULL stays NULL.

    Adding seconds to a zone-less epoch and casting to string is independent
    of the session time zone, unlike ``from_unixtime`` or ``date_format``.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")


def status_label(is_read: Column) -> Column:
    """``read`` when the flag is 1, else ``unread`` (NULL included)."""
    return F.when(is_read == 1, F.lit("read")).otherwise(F.lit("unread"))


def starred_label(is_starred: Column) -> Column:
    """``starred`` when the flag is 1, else the empty string."""
    return F.when(is_starred == 1, F.lit("starred")).otherwise(F.lit(""))


def preview(summary: Column, chars: int = 300) -> Column:
    """The first ``chars`` characters of the summary; NULL stays NULL."""
    return F.substring(summary, 1, chars)


def has_html(blob: Column) -> Column:
    """True when the stored page has at least one byte; NULL is false."""
    return F.coalesce(F.octet_length(blob), F.lit(0)) > 0


def nonempty(col: Column) -> Column:
    """True when a string is neither NULL nor empty."""
    return F.coalesce(F.length(col), F.lit(0)) > 0
