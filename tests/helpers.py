"""Small hand-built tables for unit tests."""

from feedscope.sources import schema

_ARTICLE_DEFAULTS = dict(
    title=None, feed=None, author=None, url=None, published_s=None, read_s=None,
    is_read=0, is_starred=0, is_archived=0, summary=None, html_zlib=None, search_id=None,
)


def make_articles(spark, rows):
    """Articles from dicts; unspecified columns take defaults (live, unread)."""
    full = []
    for r in rows:
        d = dict(_ARTICLE_DEFAULTS)
        d.update(r)
        full.append(tuple(d[f.name] for f in schema.ARTICLES.fields))
    return spark.createDataFrame(full, schema.ARTICLES)


def make_docs(spark, rows):
    """Search documents from dicts with a search_id and optional fields."""
    full = [(r["search_id"], r.get("title"), r.get("author"), r.get("feed"), r.get("body")) for r in rows]
    return spark.createDataFrame(full, schema.SEARCH_DOCS)


def ids(df, col="search_id"):
    return sorted(r[0] for r in df.select(col).collect())
