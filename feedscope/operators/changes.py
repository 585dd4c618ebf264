"""Bringing written tables up to date with later saves of articles.

A save holds an article's whole row as it was then, with the text of its
search row, or it records the deletion. Of several saves only the last one
counts: greatest ``changed_s``, then greatest ``change_id``. So saves may
arrive in any order, and applying them twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_text
from ..functions.html import blob_text
from ..sources.schema import ARTICLES, SEARCH_FIELDS
from .content import choose_content, with_content
from .filters import distinct_articles


def last_changes(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``columns`` of the last save of each non-NULL ``key``."""
    last = F.max_by(F.struct(*columns), F.struct("changed_s", "change_id"))
    per_key = changes.where(F.col(key).isNotNull()).groupBy(key).agg(last.alias("last"))
    return per_key.select(key, "last.*")


def _deleted() -> Column:
    return F.coalesce(F.col("is_deleted") == 1, F.lit(False))


def refresh_articles(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """The articles after all saves, one row each, with the ``changed_s`` of the last.

    A saved article takes every column from its last save, NULLs included;
    one whose last save is a deletion is gone. The others stay as they are,
    with ``changed_s`` NULL.
    """
    names = ARTICLES.fieldNames()
    last = last_changes(changes, "article_id", [*names[1:], "is_deleted", "changed_s"])
    saved = last.where(~_deleted()).select(*names, "changed_s")
    changed_ids = changes.select("article_id").distinct()
    others = distinct_articles(articles.select(names).join(changed_ids, "article_id", "left_anti"))
    return saved.unionByName(others.withColumn("changed_s", F.lit(None).cast("bigint")))


def _text_digest() -> Column:
    # NULL and empty text have the same tokens: none.
    return F.md5(F.concat(*[F.md5(F.coalesce(F.col(f), F.lit(""))) for f in SEARCH_FIELDS]))


def changed_texts(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Search rows whose text the saves changed, added or deleted, as last saved.

    ``deleted`` marks rows that are gone. Texts are compared by digest, so
    the unchanged search rows are read but their text is not shuffled.
    """
    last = last_changes(changes, "search_id", [*SEARCH_FIELDS, "is_deleted"])
    before = docs.select("search_id", _text_digest().alias("before"))
    same = _text_digest().eqNullSafe(F.col("before"))
    rows = last.join(before, "search_id", "left").where(_deleted() | ~same)
    return rows.select("search_id", *SEARCH_FIELDS, _deleted().alias("deleted"))


def refresh_content(written: DataFrame, articles: DataFrame, changes: DataFrame) -> DataFrame:
    """The plain-text table ``written`` of ``articles`` (each once) after all saves.

    Pages are compared by digest. An unchanged page keeps its written text, or,
    where it gave none, follows the new summary; only changed ones are extracted.
    """
    last = last_changes(changes, "article_id", ["html_zlib", "summary", "is_deleted"])
    before = articles.select("article_id", F.md5("html_zlib").alias("before"), F.lit(True).alias("known"))
    saved = last.where(~_deleted()).join(before, "article_id", "left")
    same = F.col("known").isNotNull() & F.md5("html_zlib").eqNullSafe(F.col("before"))
    extracted = with_content(saved.where(~same))
    texts = written.where("content_source = 'html'").select("article_id", F.col("content").alias("text"))
    kept_pages = saved.where(same).select("article_id", "summary").join(texts, "article_id", "left")
    content, source = choose_content(F.col("text"), F.col("summary"))
    kept_pages = kept_pages.select("article_id", content.alias("content"), source.alias("content_source"))
    others = written.join(last.select("article_id"), "article_id", "left_anti")
    columns = ["article_id", "content", "content_source"]
    return others.select(columns).unionByName(kept_pages).unionByName(extracted.select(columns))


def edited_since_read(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Live read articles (each once in ``articles``) whose title or content changed after they were read.

    Returns ``article_id, read_date, old_title, title, old_content, content``. The
    version read is the last one saved up to the time of reading, or else the
    first. Which versions those are is decided on times and flags alone; pages
    are then fetched for these two only, and extracted where they differ.
    """
    order = F.struct("changed_s", "change_id")
    flags = F.max_by(F.struct("change_id", "is_deleted", "is_archived", "is_read", "read_s"), order)
    last = changes.groupBy("article_id").agg(flags.alias("last")).select("article_id", "last.*")
    last = last.where(~_deleted()).where("is_archived = 0 AND is_read = 1 AND read_s IS NOT NULL")
    saves = changes.where(~_deleted()).select("article_id", "changed_s", "change_id")
    seen = saves.join(last.select("article_id", "read_s", F.col("change_id").alias("new_id")), "article_id")
    seen = seen.groupBy("article_id", "read_s", "new_id").agg(
        F.max(F.when(F.col("changed_s") <= F.col("read_s"), order))["change_id"].alias("seen_id"),
        F.min(order)["change_id"].alias("first_id"),
    )
    version = ["title", "summary", "html_zlib"]
    stored = articles.select("article_id", F.struct(*version).alias("stored"))
    saved = changes.select("change_id", F.struct(*version).alias("saved"))
    rows = seen.join(saved.select(F.col("change_id").alias("new_id"), F.col("saved").alias("new")), "new_id")
    before = F.coalesce("seen_id", F.when(F.col("stored").isNull(), F.col("first_id")))
    rows = rows.join(stored, "article_id", "left").withColumn("old_id", before)
    rows = rows.join(saved.select(F.col("change_id").alias("old_id"), F.col("saved").alias("old")), "old_id", "left")
    rows = rows.withColumn("old", F.coalesce("old", "stored")).where(~F.col("old").eqNullSafe(F.col("new")))

    def content(side: str) -> Column:
        return choose_content(blob_text(F.col(f"{side}.html_zlib")), F.col(f"{side}.summary"))[0]

    compared = rows.select(
        "article_id", utc_text(F.col("read_s")).alias("read_date"), F.col("old.title").alias("old_title"),
        F.col("new.title").alias("title"), content("old").alias("old_content"), content("new").alias("content"),
    )
    same = F.col("old_title").eqNullSafe(F.col("title")) & F.col("old_content").eqNullSafe(F.col("content"))
    return compared.where(~same)
