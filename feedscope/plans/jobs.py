"""Runnable jobs: each reads a folder of library tables and returns a result.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds
``articles.parquet``, ``search_docs.parquet`` and ``fetch_ids.parquet``;
keyword arguments choose the search and its filters. Jobs that write tables
put them under the session's shared folder (``spark.checkpoint.dir``), in a
sub-folder named after the job and the input, so a rerun on the same input
overwrites its own output instead of adding to it.

The default search words are ordinary English words; pass your own match
trees built with :mod:`feedscope.operators.match`.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.snippet import snippet
from ..operators import aggregates, changes, content, links, lookup, newest_first, page_links, records, segments, suggestions
from ..operators.docstore import (
    DocStore,
    bucket_count,
    files_per_bucket,
    read_article_store,
    read_store,
    write_article_store,
    write_store,
)
from ..operators import postings as index
from ..operators.rarest_first import rarest_first
from ..operators.match import (
    Match,
    all_of,
    any_of,
    but_not,
    in_fields,
    near,
    phrase,
    prefix,
    scan_ids,
    selects,
    starts_with,
    term,
)
from ..operators.query_text import match_of
from ..sources import schema, sinks, tables
from . import reports, requests
from . import article_search as plans

log = logging.getLogger(__name__)


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_articles(spark, tables.table_path(base_dir, "articles"))


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_search_docs(spark, tables.table_path(base_dir, "search_docs"))


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_fetch_ids(spark, tables.table_path(base_dir, "fetch_ids"))


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_article_changes(spark, tables.table_path(base_dir, "article_changes"))


def output_dir(spark: SparkSession, job: str) -> str:
    """A new shared folder for one run of ``job``, so earlier results stay readable."""
    return sinks.shared_dir(spark, f"{job}/{uuid.uuid4().hex}")


def stored_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    """The shared folder that runs over the tables in ``base_dir`` use again."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return sinks.shared_dir(spark, f"{job}/{key}")


def default_match() -> Match:
    """``climate OR (thing AND change)``: a word, or two words anywhere."""
    return any_of(term("climate"), all_of(term("thing"), term("change")))


# -- search ------------------------------------------------------------------


def wanted(match: Match | str | None, default: Match) -> Match | None:
    """The match tree of a search: as given, typed (see :mod:`..operators.query_text`), or ``default``.

    None for ``""`` and ``"*"``, which ask for the most recently read articles.
    """
    if isinstance(match, str):
        return None if match.strip() in ("", "*") else match_of(match)
    return default if match is None else match


def search_articles(spark, base_dir, match=None, status="all", feed=None, k=20):
    """Newest-first keyword search with status and feed filters.

    The match is evaluated over every search document (scan form). It can be
    typed, as in ``"climate OR (thing AND change)"``. An empty search (``""`` or
    ``"*"``) returns :func:`recent_reads`, as in every search job.
    """
    match = wanted(match, default_match())
    if match is None:
        return recent_reads(spark, base_dir, status, feed, k)
    return plans.search(_articles(spark, base_dir), _docs(spark, base_dir), match, status, feed, k)


def postings_path(spark, base_dir, rebuild: bool = False) -> str:
    """Where the postings table of ``base_dir``'s search documents is written.

    It is stored under the version of the search table, so it is built
    once and reused until that table changes. A build that stopped
    half-way left no ``_SUCCESS`` marker and is redone (overwriting).
    """
    docs_path = tables.table_path(base_dir, "search_docs")
    path = stored_dir(spark, f"postings/{tables.version(spark, docs_path)}", base_dir)
    if rebuild or not tables.exists(spark, f"{path}/_SUCCESS"):
        sinks.write_postings(index.postings(_docs(spark, base_dir)), path)
    return path


def postings_table(spark, base_dir) -> DataFrame:
    """The written postings table of ``base_dir``'s search documents."""
    return tables.read_postings(spark, postings_path(spark, base_dir))


def timed_postings(spark, base_dir, part_bytes: int = newest_first.PART_BYTES) -> newest_first.TimedPostings:
    """The written postings laid out by the time of their articles.

    Kept under the versions of both tables, as articles are published, archived
    and linked without a change of the search table.
    """
    source = postings_path(spark, base_dir)
    version = tables.version(spark, tables.table_path(base_dir, "articles"))
    path = f"{source}-newest-first-{version}-{part_bytes}"
    if not tables.exists(spark, f"{path}/bounds/_SUCCESS"):
        parts = 1 + tables.total_bytes(spark, source) // part_bytes
        newest_first.write_timed(tables.read_postings(spark, source), _articles(spark, base_dir), path, parts)
    return newest_first.read_timed(spark, path)


def document_store(spark, base_dir, rebuild: bool = False) -> DocStore:
    """The bucketed document store of ``base_dir``'s search bodies.

    Like the postings, it is kept under the version of the search table
    and rebuilt only when that table changes (or a build did not finish).
    """
    docs_path = tables.table_path(base_dir, "search_docs")
    size = tables.total_bytes(spark, docs_path)
    path = stored_dir(spark, f"docstore/{tables.version(spark, docs_path)}", base_dir)
    buckets = bucket_count(size)
    if rebuild or not tables.exists(spark, f"{path}/_SUCCESS"):
        write_store(_docs(spark, base_dir), path, buckets, files=files_per_bucket(size))
    return read_store(spark, path, buckets)


def search_articles_indexed(spark, base_dir, match=None, status="all", feed=None, k=20):
    """The same search answered from the written postings table.

    Match ids come from the postings, newest articles first and only as many
    as the result needs, in the blocks that hold the rarest required word, and
    the bodies of the returned rows (for their snippets) from the bucketed
    document store, so the query does not read the full text. The first search
    builds both.
    """
    match = wanted(match, default_match())
    if match is None:
        return recent_reads(spark, base_dir, status, feed, k)
    timed = rarest_first(timed_postings(spark, base_dir), match)
    post, bits = plans.certain_postings(_articles(spark, base_dir), match, timed, status, feed, k)
    store = document_store(spark, base_dir)
    return plans.search(
        _articles(spark, base_dir), _docs(spark, base_dir), match, status, feed, k, postings=post, store=store, bits=bits,
    )


def search_by_feed(spark, base_dir, feed="Morning Ledger Digest", match=None, status="all", k=20):
    """Keyword search within one feed (exact, case-sensitive name)."""
    if not feed:
        raise ValueError("search_by_feed needs a feed name")
    return search_articles(spark, base_dir, term("thing") if match is None else match, status, feed, k)


def recent_reads(spark, base_dir, status="all", feed=None, k=20):
    """Most recently read live articles (what an empty search returns)."""
    return plans.recent_reads(_articles(spark, base_dir), status, feed, k)


def search_result_count(spark, base_dir, match=None, status="all", feed=None, k=20):
    """Rows a search returns, after the limit.

    An empty search (``match`` given as ``""`` or ``"*"``) means the most
    recently read articles, so it counts those.
    """
    match = wanted(match, default_match())
    return plans.result_count(_articles(spark, base_dir), _docs(spark, base_dir), match, status, feed, k)


def article_store(spark, base_dir, rebuild: bool = False) -> DocStore:
    """Every article once, bucketed by id and kept under the version of the articles.

    The content and fetch jobs read their pages here. Only writing it shuffles them.
    """
    arts_path = tables.table_path(base_dir, "articles")
    size = tables.total_bytes(spark, arts_path)
    path = stored_dir(spark, f"articlestore/{tables.version(spark, arts_path)}", base_dir)
    buckets = bucket_count(size)
    if rebuild or not tables.exists(spark, f"{path}/_SUCCESS"):
        write_article_store(_articles(spark, base_dir), path, buckets, files_per_bucket(size))
    return read_article_store(spark, path, buckets)


def search_with_content(spark, base_dir, match=None, status="all", feed=None, k=20):
    """Search results with the full plain text of each hit.

    The hits' pages come from the article store, so only the buckets holding
    them are read. The first search builds it.
    """
    match = wanted(match, term("climate"))
    articles, pages = _articles(spark, base_dir), article_store(spark, base_dir).only("html_zlib")
    if match is None:
        return plans.recent_reads(articles, status, feed, k, with_content=True, pages=pages)
    return reports.search_with_content(articles, _docs(spark, base_dir), match, status, feed, k, pages=pages)


def export_search_json(spark, base_dir, match=None, status="all", feed=None, k=20, path=None):
    """Write search results as JSON lines and return them as read back."""
    hits = search_articles(spark, base_dir, match, status, feed, k)
    return reports.export_json(hits, path or output_dir(spark, "search_json"))


def starred_any_search(spark, base_dir, a="climate", b="thing", c="then", k=5):
    """Newest starred articles matching ``a OR (b AND c)``."""
    match = any_of(term(a), all_of(term(b), term(c)))
    return search_articles(spark, base_dir, match, status="starred", k=k)


def search_but_not(spark, base_dir, a="thing", b="then", k=5):
    """Newest articles mentioning ``a`` and, in no field, ``b``."""
    return search_articles(spark, base_dir, but_not(term(a), term(b)), k=k)


def phrase_search(spark, base_dir, text="of the", k=5):
    """Newest articles containing an exact phrase in one field."""
    return search_articles(spark, base_dir, phrase(text), k=k)


def starred_but_not_newest_five(spark, base_dir, a="thing", b="then"):
    """The five newest starred articles mentioning ``a`` but not ``b``."""
    return search_articles(spark, base_dir, but_not(term(a), term(b)), status="starred", k=5)


def match_counts_by_feed(spark, base_dir, match=None):
    """Matching live articles and unread matches per feed."""
    match = wanted(match, term("climate"))
    return reports.match_counts_by_feed(_articles(spark, base_dir), _docs(spark, base_dir), match)


def search_query_text(spark, base_dir, k=20, path=None):
    """Answer every stored search request, typed in the reader's search language.

    The records and the list of requests that are not well formed are written to
    ``path`` (``records`` and ``invalid``); the records are returned. The index of
    the search table is read, and built first if there is none.
    """
    asked = tables.read_search_requests(spark, tables.table_path(base_dir, "search_requests"))
    path = path or output_dir(spark, "search_query_text")
    parsed = sinks.stored(requests.parse_requests(asked), "parsed_requests")
    sinks.write_table(requests.invalid_requests(asked, parsed), f"{path}/invalid")
    invalid = spark.read.parquet(f"{path}/invalid").count()
    if invalid:
        log.warning("%d search requests are not well formed; they are listed in %s/invalid", invalid, path)
    records = requests.answer_requests(_articles(spark, base_dir), postings_table(spark, base_dir), asked, k, parsed)
    sinks.write_table(records, f"{path}/records")
    return spark.read.parquet(f"{path}/records")


def reading_suggestions(spark, base_dir):
    """Unread articles, ranked by how likely the reader is to star them."""
    scored = suggestions.star_chances(_articles(spark, base_dir), _docs(spark, base_dir))
    ranked = plans.numbered(scored, [F.desc("score"), F.asc("article_id")], "rank", bounded=False)
    return ranked.select("article_id", "title", "feed", "score", F.col("rank").cast("long").alias("rank"))


# -- full-text building blocks ---------------------------------------------------


def tokenize_docs(spark, base_dir):
    """Folded token arrays of every search document's four fields."""
    return index.tokenize(_docs(spark, base_dir))


def _ids(spark, base_dir, match: Match) -> DataFrame:
    return scan_ids(_docs(spark, base_dir), match)


def match_term(spark, base_dir, word="climate"):
    """Search ids containing ``word`` as a whole token in any field."""
    return _ids(spark, base_dir, term(word))


def match_and(spark, base_dir, words=("thing", "change")):
    """Search ids matching every word (in any fields)."""
    return _ids(spark, base_dir, all_of(*[term(w) for w in words]))


def match_or(spark, base_dir, words=("thing", "change")):
    """Search ids matching at least one word."""
    return _ids(spark, base_dir, any_of(*[term(w) for w in words]))


def match_not(spark, base_dir, keep="thing", drop="then"):
    """Search ids matching ``keep`` and not ``drop`` in any field."""
    return _ids(spark, base_dir, but_not(term(keep), term(drop)))


def match_phrase(spark, base_dir, text="of the"):
    """Search ids with the phrase's tokens consecutive in one field."""
    return _ids(spark, base_dir, phrase(text))


def match_prefix(spark, base_dir, text="thing*"):
    """Search ids with a token starting with the prefix (after an optional phrase)."""
    return _ids(spark, base_dir, prefix(text))


def match_near(spark, base_dir, texts=("climate", "change"), distance=5):
    """Search ids where the phrases occur within ``distance`` tokens in one field."""
    return _ids(spark, base_dir, near(*texts, distance=distance))


def match_in_field(spark, base_dir, text="of the", fields=None, exclude=("body",)):
    """Search ids where a phrase matches outside the excluded fields."""
    return _ids(spark, base_dir, in_fields(phrase(text), fields=fields, exclude=exclude))


def match_initial(spark, base_dir, text="^the"):
    """Search ids where a field starts with the phrase."""
    return _ids(spark, base_dir, starts_with(text))


def snippets(spark, base_dir, match=None):
    """Highlighted body excerpt of every search document the match selects."""
    match = match or any_of(term("climate"), phrase("of the"))
    docs = tables.spread(_docs(spark, base_dir))
    selected = docs.where(selects(match, docs))
    return selected.select("search_id", snippet("body", tuple(match.hit_phrases())).alias("snippet"))


def build_postings(spark, base_dir):
    """Write the positional postings table of all search text; return it."""
    path = output_dir(spark, "build_postings")
    sinks.write_postings(index.postings(_docs(spark, base_dir)), path)
    return tables.read_postings(spark, path)


def postings_refresh(spark, base_dir):
    """Bring the written postings table up to date with later saves of articles.

    The table stays as it is. Only search rows whose text changed are tokenized
    again, into a segment of their own (see :mod:`feedscope.operators.segments`);
    readers see both as one refreshed table.
    """
    root = output_dir(spark, "postings_refresh")
    segments.start(spark, root, postings_path(spark, base_dir))
    changed = sinks.stored(changes.changed_texts(_docs(spark, base_dir), _changes(spark, base_dir)), "changed_texts")
    segments.add_segment(spark, root, changed.where(~F.col("deleted")), gone=changed)
    return segments.read_segments(spark, root)


# -- statistics ---------------------------------------------------------------------


def feed_counts(spark, base_dir):
    """Live article and unread counts per feed."""
    return aggregates.feed_counts(_articles(spark, base_dir))


def top_feeds(spark, base_dir, k=20):
    """The k largest feeds, ranked from one."""
    return plans.top_feeds(_articles(spark, base_dir), k)


def feed_activity(spark, base_dir):
    """Live articles, read and unread per feed and month of publication."""
    return aggregates.feed_activity(_articles(spark, base_dir))


def feed_name_variants(spark, base_dir):
    """Feed names that are spellings of one another and split a feed's counts."""
    return aggregates.feed_name_variants(_articles(spark, base_dir))


def words_by_month(spark, base_dir):
    """In how many articles each word occurs per month of publication."""
    return aggregates.words_by_month(_articles(spark, base_dir), _docs(spark, base_dir))


def library_stats(spark, base_dir):
    """One row of whole-library statistics over live articles."""
    return aggregates.library_stats(_articles(spark, base_dir))


def library_stats_approx(spark, base_dir):
    """Library statistics with an approximate distinct-feed count."""
    return aggregates.library_stats_approx(_articles(spark, base_dir))


def unsearchable_articles(spark, base_dir):
    """Live articles whose link to the search table is missing or broken."""
    return links.unsearchable(_articles(spark, base_dir), _docs(spark, base_dir))


def stale_search_docs(spark, base_dir):
    """Search rows whose title, author or feed copy differs from the article."""
    return links.stale_copies(_articles(spark, base_dir), _docs(spark, base_dir))


def orphan_search_docs(spark, base_dir):
    """Search rows no article points at."""
    return links.orphans(_articles(spark, base_dir), _docs(spark, base_dir))


# -- records --------------------------------------------------------------------------


def article_records(spark, base_dir, match=None, status="all", feed=None, k=20):
    """Search hits as uniform (id, title, text, url) records."""
    return records.article_records(search_articles(spark, base_dir, match, status, feed, k))


def feed_records(spark, base_dir, k=20):
    """Top feeds as uniform records."""
    return records.feed_records(top_feeds(spark, base_dir, k))


def stats_record(spark, base_dir):
    """Library statistics as one uniform record."""
    return records.stats_record(library_stats(spark, base_dir))


def search_digest(spark, base_dir, match=None, status="all", feed=None, k=20):
    """One short text entry per search hit, numbered in result order."""
    hits = search_articles(spark, base_dir, match, status, feed, k)
    return reports.digest(hits, bounded=k is not None and k <= plans.BROADCAST_ROWS)


# -- later saves ------------------------------------------------------------------------


def refresh_articles(spark, base_dir):
    """Write the articles table brought up to date with later saves; return it."""
    path = output_dir(spark, "refresh_articles")
    sinks.write_table(changes.refresh_articles(_articles(spark, base_dir), _changes(spark, base_dir)), path)
    return spark.read.parquet(path)


def edited_since_read(spark, base_dir):
    """Articles whose title or text changed after the reader read them."""
    return changes.edited_since_read(_unique_articles(spark, base_dir), _changes(spark, base_dir))


def repair_search_docs(spark, base_dir, path=None):
    """Write a search table in line with the articles, and the articles linked to it.

    The two tables lie under ``path`` as ``search_docs.parquet`` and
    ``articles.parquet``. Returned are the search rows with their articles' ids.
    """
    path = path or output_dir(spark, "repair_search_docs")
    articles = _unique_articles(spark, base_dir)
    rows = links.repaired_docs(articles, _docs(spark, base_dir), content_table(spark, base_dir), unique=True)
    sinks.write_table(rows, f"{path}/repaired")
    rows = spark.read.parquet(f"{path}/repaired")
    sinks.write_table(rows.select(schema.SEARCH_DOCS.fieldNames()), tables.table_path(path, "search_docs"))
    linked = _articles(spark, base_dir).drop("search_id").join(rows.select("article_id", "search_id"), "article_id")
    sinks.write_table(linked.select(schema.ARTICLES.fieldNames()), tables.table_path(path, "articles"))
    return rows


# -- content and fetch ----------------------------------------------------------------


def _unique_articles(spark, base_dir) -> DataFrame:
    return article_store(spark, base_dir).rows.drop("bucket")


def fetch_articles(spark, base_dir):
    """Requested articles with metadata and full plain-text content."""
    return lookup.fetch(_unique_articles(spark, base_dir), _requests(spark, base_dir), unique=True)


def fetch_missing_ids(spark, base_dir):
    """Requested ids that match no article, with request counts."""
    return lookup.missing_ids(_articles(spark, base_dir), _requests(spark, base_dir))


def article_documents(spark, base_dir):
    """One text document per fetched article."""
    return records.documents(fetch_articles(spark, base_dir))


def inflate_html(spark, base_dir):
    """Every stored page inflated to HTML text (NULL where unreadable)."""
    return content.inflate(_unique_articles(spark, base_dir), unique=True)


def html_to_text(spark, base_dir):
    """Every page's plain text by the tag, entity and white-space rules."""
    return content.page_texts(_unique_articles(spark, base_dir), unique=True)


def resolve_content(spark, base_dir):
    """Each article's content: page text, else summary, else nothing."""
    return content.resolve_content(_unique_articles(spark, base_dir), unique=True)


def content_source_counts(spark, base_dir):
    """How many articles have page text, only a summary, or nothing."""
    return content.content_source_counts(_unique_articles(spark, base_dir), unique=True)


def extract_content(spark, base_dir, path=None):
    """Write the plain text of the whole corpus as a table and return it."""
    path = path or output_dir(spark, "content")
    sinks.write_table(content.resolve_content(_unique_articles(spark, base_dir), unique=True), path)
    return spark.read.parquet(path)


def content_table(spark, base_dir) -> DataFrame:
    """The written plain-text table, kept under the version of the articles; built if there is none."""
    version = tables.version(spark, tables.table_path(base_dir, "articles"))
    path = stored_dir(spark, f"content/{version}", base_dir)
    if not tables.exists(spark, f"{path}/_SUCCESS"):
        extract_content(spark, base_dir, path)
    return spark.read.parquet(path)


def bad_html_blobs(spark, base_dir, path=None):
    """Write the quarantine list of unreadable pages and return it."""
    path = path or output_dir(spark, "bad_html_blobs")
    sinks.write_table(content.bad_blobs(_unique_articles(spark, base_dir), unique=True), path)
    return spark.read.parquet(path)


def derive_search_docs(spark, base_dir):
    """A full-text table derived from articles, with extracted content as body."""
    return content.derive_search_docs(_unique_articles(spark, base_dir), unique=True)


def links_by_month(spark, base_dir):
    """Web addresses that articles link to in each month, with their articles and feeds."""
    return page_links.links_by_month(_unique_articles(spark, base_dir), unique=True)


def content_refresh(spark, base_dir, path=None):
    """Bring the written plain-text table up to date with later saves of articles.

    Only pages whose bytes changed are extracted again. The refreshed table is
    written to its own folder and returned.
    """
    written = content_table(spark, base_dir)
    path = path or output_dir(spark, "content_refresh")
    refreshed = changes.refresh_content(written, _unique_articles(spark, base_dir), _changes(spark, base_dir))
    sinks.write_table(refreshed, path)
    return spark.read.parquet(path)
