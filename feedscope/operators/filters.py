"""Row filters over the articles table.

All of them are plain ``where`` clauses, so Catalyst pushes them into the
Parquet scan. Copies of an article row are identical, which makes every
filter commute with de-duplication: filter first, then de-duplicate the
(much smaller) survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUSES = ("all", "starred", "read", "unread")


def check_status(status: str) -> str:
    if status not in STATUSES:
        raise ValueError(f"unknown status {status!r}; expected one of {STATUSES}")
    return status


def check_limit(k: int | None) -> int | None:
    if k is not None and (isinstance(k, bool) or int(k) != k or k < 1):
        raise ValueError(f"limit must be a positive integer or None, not {k!r}")
    return k


def live(df: DataFrame) -> DataFrame:
    """Articles that are not archived; a NULL flag counts as archived."""
    return df.where(F.col("is_archived") == 0)


def with_status(df: DataFrame, status: str = "all") -> DataFrame:
    """``starred``: starred = 1; ``read``: read = 1; ``unread``: read = 0."""
    check_status(status)
    if status == "starred":
        return df.where(F.col("is_starred") == 1)
    if status == "read":
        return df.where(F.col("is_read") == 1)
    if status == "unread":
        return df.where(F.col("is_read") == 0)
    return df


def in_feed(df: DataFrame, feed: str | None = None) -> DataFrame:
    """Exact, case-sensitive feed equality; ``None`` or ``''`` keeps all rows."""
    if not feed:
        return df
    return df.where(F.col("feed") == F.lit(feed))


def read_history(df: DataFrame) -> DataFrame:
    """Read articles that carry a read date."""
    return df.where((F.col("is_read") == 1) & F.col("read_s").isNotNull())


def distinct_articles(df: DataFrame, unique: bool = False) -> DataFrame:
    """One row per article_id; ``unique`` says that ``df`` has no copies, so nothing is shuffled.

    Rows with equal ``article_id`` are copies, identical in every column, so
    a plain ``distinct`` keeps exactly one row per article. It plans as a
    hash aggregate on the row (partial before the shuffle), where keeping
    one row per id would need a sort-based ``first`` over string columns.
    """
    return df if unique else df.distinct()
