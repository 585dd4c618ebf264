"""DuckDB SQL stating the results of the jobs in :mod:`feedscope.plans.jobs`
with their default parameters, over views ``articles``, ``search_docs`` and
``fetch_ids``. The tests run these against the same tables and compare.

The statements share the tokenizer rules with the library (accent table from
:func:`feedscope.functions.text.accent_table`, then lower case, then runs of
letters, numbers and private-use characters), written with DuckDB functions.
"""

from __future__ import annotations

from ..functions.text import accent_table

_SRC, _DST = accent_table()


def _tok(col: str) -> str:
    return (
        f"regexp_extract_all(lower(translate(coalesce({col}, ''), '{_SRC}', '{_DST}')), "
        r"'[\p{L}\p{N}\p{Co}]+')"
    )


def _utc(col: str) -> str:
    return f"strftime(make_timestamp({col} * 1000000), '%Y-%m-%d %H:%M:%S')"


_TOKENS = f"""SELECT search_id, {_tok('title')} AS ti, {_tok('author')} AS au,
       {_tok('feed')} AS fe, {_tok('body')} AS bo
FROM search_docs"""

_FIELDS = ("ti", "au", "fe", "bo")


def _any_field(template: str, fields=_FIELDS) -> str:
    return "(" + " OR ".join(template.format(f=f) for f in fields) + ")"


def _term(word: str, fields=_FIELDS) -> str:
    return _any_field(f"list_contains({{f}}, '{word}')", fields)


def _phrase(text: str, fields=_FIELDS) -> str:
    return _any_field(f"contains(' ' || array_to_string({{f}}, ' ') || ' ', ' {text} ')", fields)


def _select_ids(cond: str) -> str:
    return f"WITH t AS ({_TOKENS})\nSELECT search_id FROM t WHERE {cond}"


# Documents (search ids) selected by each default match.
MATCH_TERM_CLIMATE_SQL = _select_ids(_term("climate"))
MATCH_THING_AND_CHANGE_SQL = _select_ids(f"{_term('thing')} AND {_term('change')}")
MATCH_THING_OR_CHANGE_SQL = _select_ids(f"({_term('thing')} OR {_term('change')})")
MATCH_THING_NOT_THEN_SQL = _select_ids(f"{_term('thing')} AND NOT {_term('then')}")
MATCH_PHRASE_OF_THE_SQL = _select_ids(_phrase("of the"))
MATCH_PREFIX_THING_SQL = _select_ids(
    _any_field("len(list_filter({f}, lambda x: starts_with(x, 'thing'))) > 0")
)
# 'climate' and 'change' with at most 5 tokens between them, in one field.
MATCH_NEAR_CLIMATE_CHANGE_SQL = _select_ids(
    _any_field(
        "len(list_filter(range(len({f})), lambda i: {f}[i + 1] = 'climate' AND "
        "len(list_filter(range(len({f})), lambda j: {f}[j + 1] = 'change' AND abs(j - i) <= 6)) > 0)) > 0"
    )
)
MATCH_PHRASE_OF_THE_OUTSIDE_BODY_SQL = _select_ids(_phrase("of the", ("ti", "au", "fe")))
MATCH_INITIAL_THE_SQL = _select_ids(_any_field("coalesce({f}[1] = 'the', false)"))

TOKENIZE_DOCS_SQL = f"""SELECT search_id, {_tok('title')} AS title_tokens, {_tok('author')} AS author_tokens,
       {_tok('feed')} AS feed_tokens, {_tok('body')} AS body_tokens
FROM search_docs"""

POSTINGS_SQL = f"""WITH t AS ({_TOKENS}),
occ AS (
  SELECT search_id, 'title' AS field, unnest(ti) AS term, unnest(range(len(ti))) AS pos FROM t
  UNION ALL SELECT search_id, 'author', unnest(au), unnest(range(len(au))) FROM t
  UNION ALL SELECT search_id, 'feed', unnest(fe), unnest(range(len(fe))) FROM t
  UNION ALL SELECT search_id, 'body', unnest(bo), unnest(range(len(bo))) FROM t
)
SELECT term, search_id, field, CAST(list(pos ORDER BY pos) AS INTEGER[]) AS positions
FROM occ GROUP BY term, search_id, field"""

_LIVE = """SELECT DISTINCT article_id, title, feed, author, url, published_s, read_s,
       is_read, is_starred, is_archived, summary, search_id
FROM articles WHERE is_archived = 0"""

FEED_COUNTS_SQL = f"""WITH a AS ({_LIVE})
SELECT feed, CAST(count(*) AS BIGINT) AS article_count,
       CAST(count(*) FILTER (WHERE is_read = 0) AS BIGINT) AS unread_count
FROM a WHERE feed IS NOT NULL AND feed <> '' GROUP BY feed"""

LIBRARY_STATS_SQL = f"""WITH a AS ({_LIVE})
SELECT CAST(count(*) AS BIGINT) AS total_articles,
       CAST(sum(CASE WHEN is_read = 1 THEN 1 ELSE 0 END) AS BIGINT) AS read_articles,
       CAST(sum(CASE WHEN is_read = 0 THEN 1 ELSE 0 END) AS BIGINT) AS unread_articles,
       CAST(sum(CASE WHEN is_starred = 1 THEN 1 ELSE 0 END) AS BIGINT) AS starred_articles,
       CAST(count(DISTINCT feed) AS BIGINT) AS total_feeds
FROM a"""

TOP_FEEDS_SQL = f"""WITH fc AS ({FEED_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY article_count DESC, feed) AS INTEGER) AS rank,
       feed, article_count, unread_count
FROM fc ORDER BY rank LIMIT 20"""

FEED_RECORDS_SQL = f"""WITH tf AS ({TOP_FEEDS_SQL})
SELECT feed AS id, feed AS title,
       'Feed with ' || article_count || ' articles (' || unread_count || ' unread)' AS text,
       CAST(NULL AS VARCHAR) AS url
FROM tf"""

STATS_RECORD_SQL = f"""WITH s AS ({LIBRARY_STATS_SQL})
SELECT 'stats' AS id, 'Database Statistics' AS title,
       'Total: ' || coalesce(CAST(total_articles AS VARCHAR), 'null')
       || ', Read: ' || coalesce(CAST(read_articles AS VARCHAR), 'null')
       || ', Unread: ' || coalesce(CAST(unread_articles AS VARCHAR), 'null')
       || ', Starred: ' || coalesce(CAST(starred_articles AS VARCHAR), 'null')
       || ', Feeds: ' || coalesce(CAST(total_feeds AS VARCHAR), 'null') AS text,
       CAST(NULL AS VARCHAR) AS url
FROM s"""

_PRESENTED = f"""article_id, title, feed, author, url, {_utc('published_s')} AS published,
       CASE WHEN is_read = 1 THEN 'read' ELSE 'unread' END AS status,
       CASE WHEN is_starred = 1 THEN 'starred' ELSE '' END AS starred,
       substr(summary, 1, 300) AS preview"""

RECENT_READS_SQL = f"""WITH a AS ({_LIVE})
SELECT {_PRESENTED}, {_utc('read_s')} AS read_date
FROM a WHERE is_read = 1 AND read_s IS NOT NULL
ORDER BY read_s DESC, article_id LIMIT 20"""

# Live articles matching the default search: climate OR (thing AND change).
_DEFAULT_MATCH = f"({_term('climate')} OR ({_term('thing')} AND {_term('change')}))"
_MATCHING = f"""WITH t AS ({_TOKENS}), a AS ({_LIVE})
SELECT a.* FROM a WHERE a.search_id IN (SELECT search_id FROM t WHERE {_DEFAULT_MATCH})"""

DEFAULT_SEARCH_TOP20_SQL = f"""WITH m AS ({_MATCHING})
SELECT {_PRESENTED}, published_s FROM m
ORDER BY published_s DESC NULLS LAST, article_id LIMIT 20"""

SEARCH_RESULT_COUNT_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS result_count FROM ({DEFAULT_SEARCH_TOP20_SQL})"""

ARTICLE_RECORDS_SQL = f"""WITH h AS ({DEFAULT_SEARCH_TOP20_SQL})
SELECT article_id AS id, title,
       coalesce(preview, coalesce(title, '') || ' from ' || coalesce(feed, '')) AS text,
       article_id AS url
FROM h"""

SEARCH_DIGEST_SQL = f"""WITH h AS ({DEFAULT_SEARCH_TOP20_SQL})
SELECT CAST(row_number() OVER (ORDER BY published_s DESC NULLS LAST, article_id) AS INTEGER) AS position,
       article_id,
       '• ' || coalesce(title, '') || ' (' || coalesce(feed, '') || ')' || chr(10)
       || '  ID: ' || article_id || chr(10)
       || '  Published: ' || coalesce(published, '') || chr(10)
       || '  Status: ' || status || CASE WHEN starred = 'starred' THEN ' ⭐' ELSE '' END || chr(10)
       || '  Preview: ' || coalesce(substr(preview, 1, 200), '') || '...' || chr(10) AS entry
FROM h"""

SEARCH_ALERTS_SQL = f"""WITH m AS ({_MATCHING})
SELECT article_id, feed, title, {_utc('published_s')} AS published FROM m"""

MATCH_COUNTS_CLIMATE_SQL = f"""WITH t AS ({_TOKENS}), a AS ({_LIVE})
SELECT feed, CAST(count(*) AS BIGINT) AS matching_articles,
       CAST(count(*) FILTER (WHERE is_read = 0) AS BIGINT) AS matching_unread
FROM a
WHERE a.search_id IN (SELECT search_id FROM t WHERE {_term('climate')})
  AND feed IS NOT NULL AND feed <> ''
GROUP BY feed"""

UNSEARCHABLE_ARTICLES_SQL = """SELECT DISTINCT article_id, search_id,
       CASE WHEN search_id IS NULL THEN 'no_link' ELSE 'dangling' END AS reason
FROM articles a
WHERE is_archived = 0
  AND (search_id IS NULL OR NOT EXISTS (SELECT 1 FROM search_docs d WHERE d.search_id = a.search_id))"""

ORPHAN_SEARCH_DOCS_SQL = """SELECT search_id, title, feed FROM search_docs d
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.search_id = d.search_id)"""

FETCH_MISSING_IDS_SQL = """SELECT f.article_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(min(f.request_id) AS BIGINT) AS first_request_id
FROM fetch_ids f
WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.article_id = f.article_id)
GROUP BY f.article_id"""

STALE_SEARCH_DOCS_SQL = """WITH a AS (
  SELECT DISTINCT article_id, search_id, title, author, feed FROM articles WHERE search_id IS NOT NULL
), j AS (
  SELECT a.search_id, a.article_id,
         concat_ws(',',
           CASE WHEN a.title IS DISTINCT FROM d.title THEN 'title' END,
           CASE WHEN a.author IS DISTINCT FROM d.author THEN 'author' END,
           CASE WHEN a.feed IS DISTINCT FROM d.feed THEN 'feed' END) AS stale_fields
  FROM a JOIN search_docs d ON a.search_id = d.search_id
)
SELECT search_id, article_id, stale_fields FROM j WHERE stale_fields <> ''"""


# -- searches with snippets -----------------------------------------------------

_PIECE = r"[^\p{L}\p{N}\p{Co}]*[\p{L}\p{N}\p{Co}]+"
_SEP = r"^([^\p{L}\p{N}\p{Co}]*)"


def _fold(expr: str) -> str:
    return f"lower(translate({expr}, '{_SRC}', '{_DST}'))"


def _hits(phrases: list[tuple[str, ...]]) -> str:
    """List of {p, len, ph} structs: every occurrence of every phrase in tk."""
    parts = []
    for j, words in enumerate(phrases):
        cond = " AND ".join(f"tk[i + {k + 1}] = '{w}'" for k, w in enumerate(words))
        parts.append(
            f"list_transform(list_filter(range(len(tk) - {len(words) - 1}), lambda i: {cond}), "
            f"lambda i: {{'p': i, 'len': {len(words)}, 'ph': {j}}})"
        )
    return "list_concat(" + ", ".join(parts) + ")" if len(parts) > 1 else parts[0]


def _snippet_select(source: str, phrases: list[tuple[str, ...]]) -> str:
    """Adds a ``snippet`` column to the rows of ``source`` (which has ``body``)."""
    start = "greatest(0, least(x.p, n - 32))"
    inside = f"lambda y: y.p >= {start} AND y.p + y.len - 1 <= {start} + 31"
    hit = "len(list_filter(h, lambda z: {i} >= z.p AND {i} < z.p + z.len)) > 0"
    piece_sep = f"regexp_extract(pc[i + 1], '{_SEP}', 1)"
    return f"""s1 AS (
  SELECT *, coalesce(regexp_extract_all(body, '{_PIECE}'), []) AS pc FROM {source}
), s2 AS (
  SELECT *, list_transform(pc, lambda x: {_fold("regexp_extract(x, '[\\p{L}\\p{N}\\p{Co}]+')")}) AS tk FROM s1
), s3 AS (
  SELECT *, len(tk) AS n, {_hits(phrases)} AS h FROM s2
), s4 AS (
  SELECT *, CASE WHEN len(h) = 0 THEN 0 ELSE list_sort(list_transform(h, lambda x: {{
      'a': -len(list_distinct(list_transform(list_filter(h, {inside}), lambda y: y.ph))),
      'b': -len(list_filter(h, {inside})),
      's': {start}}}))[1].s END AS s FROM s3
), s5 AS (
  SELECT *, least(s + 31, n - 1) AS e FROM s4
), s6 AS (
  SELECT *, CASE WHEN n = 0 THEN '' ELSE
    (CASE WHEN s > 0 THEN '...' ELSE '' END)
    || array_to_string(list_transform(range(s, e + 1), lambda i:
         (CASE WHEN i = s THEN '' ELSE {piece_sep} END)
         || (CASE WHEN {hit.format(i="i")} AND (i = s OR NOT {hit.format(i="(i - 1)")}) THEN '[' ELSE '' END)
         || substr(pc[i + 1], length({piece_sep}) + 1)
         || (CASE WHEN {hit.format(i="i")} AND (i = e OR NOT {hit.format(i="(i + 1)")}) THEN ']' ELSE '' END)), '')
    || (CASE WHEN e < n - 1 THEN '...' ELSE '' END) END AS snippet FROM s5
)"""


def _search_sql(cond: str, phrases, status: str = "all", feed: str | None = None, k: int | None = 20) -> str:
    flag = {"all": "TRUE", "starred": "is_starred = 1", "read": "is_read = 1", "unread": "is_read = 0"}[status]
    in_feed = "TRUE" if not feed else "feed = '" + feed.replace("'", "''") + "'"
    limit = "" if k is None else f"LIMIT {k}"
    return f"""WITH t AS ({_TOKENS}), a AS ({_LIVE}),
top AS (
  SELECT * FROM a
  WHERE a.search_id IN (SELECT search_id FROM t WHERE {cond}) AND {flag} AND {in_feed}
  ORDER BY published_s DESC NULLS LAST, article_id {limit}
), src AS (
  SELECT top.*, d.body FROM top JOIN search_docs d ON d.search_id = top.search_id
), {_snippet_select("src", phrases)}
SELECT {_PRESENTED}, snippet FROM s6"""


SEARCH_DEFAULT_SQL = _search_sql(_DEFAULT_MATCH, [("climate",), ("thing",), ("change",)])
SEARCH_THING_IN_HOT_FEED_SQL = _search_sql(_term("thing"), [("thing",)], feed="Morning Ledger Digest")
STARRED_CLIMATE_OR_THING_THEN_SQL = _search_sql(
    f"({_term('climate')} OR ({_term('thing')} AND {_term('then')}))",
    [("climate",), ("thing",), ("then",)], status="starred", k=5,
)
THING_BUT_NOT_THEN_SQL = _search_sql(f"{_term('thing')} AND NOT {_term('then')}", [("thing",)], k=5)
STARRED_THING_BUT_NOT_THEN_SQL = _search_sql(
    f"{_term('thing')} AND NOT {_term('then')}", [("thing",)], status="starred", k=5
)
PHRASE_OF_THE_TOP5_SQL = _search_sql(_phrase("of the"), [("of", "the")], k=5)

# Snippets of every search row matching climate OR "of the".
SNIPPETS_SQL = f"""WITH t AS ({_TOKENS}),
src AS (
  SELECT search_id, body FROM search_docs
  WHERE search_id IN (SELECT search_id FROM t WHERE ({_term('climate')} OR {_phrase('of the')}))
), {_snippet_select("src", [("climate",), ("of", "the")])}
SELECT search_id, snippet FROM s6"""

FEED_ACTIVITY_SQL = f"""WITH a AS ({_LIVE})
SELECT feed, strftime(make_timestamp(published_s * 1000000), '%Y-%m') AS month,
       CAST(count(*) AS BIGINT) AS articles,
       CAST(count(*) FILTER (WHERE is_read = 1) AS BIGINT) AS read_articles,
       CAST(count(*) FILTER (WHERE is_read = 0) AS BIGINT) AS unread_articles
FROM a WHERE feed IS NOT NULL AND feed <> '' AND published_s IS NOT NULL
GROUP BY ALL"""

FEED_NAME_VARIANTS_SQL = f"""WITH fc AS ({FEED_COUNTS_SQL}),
n AS (SELECT feed, array_to_string({_tok('feed')}, ' ') AS name_key, article_count FROM fc)
SELECT feed, name_key,
       first_value(feed) OVER (PARTITION BY name_key ORDER BY article_count DESC, feed) AS main_feed, article_count
FROM n WHERE name_key <> '' QUALIFY count(*) OVER (PARTITION BY name_key) > 1"""

WORDS_BY_MONTH_SQL = f"""WITH a AS ({_LIVE}), t AS ({_TOKENS}),
counted AS (
  SELECT substr({_utc('a.published_s')}, 1, 7) AS month, list_distinct(t.ti || t.bo) AS words
  FROM a JOIN t USING (search_id) WHERE a.published_s IS NOT NULL
),
m AS (SELECT month, count(*) AS total FROM counted GROUP BY month),
w AS (SELECT month, unnest(words) AS term FROM counted)
SELECT month, term, CAST(count(*) AS BIGINT) AS articles, count(*) / any_value(total) AS share
FROM w JOIN m USING (month) GROUP BY month, term"""

_ARTICLE_COLUMNS = """article_id, title, feed, author, url, published_s, read_s,
       is_read, is_starred, is_archived, summary, html_zlib, search_id"""


def _last_change(key: str) -> str:
    return f"""SELECT * FROM article_changes WHERE {key} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY changed_s DESC, change_id DESC) = 1"""


REFRESH_ARTICLES_SQL = f"""WITH c AS ({_last_change('article_id')})
SELECT {_ARTICLE_COLUMNS}, changed_s FROM c WHERE is_deleted IS DISTINCT FROM 1
UNION ALL
SELECT DISTINCT {_ARTICLE_COLUMNS}, CAST(NULL AS BIGINT)
FROM articles WHERE article_id NOT IN (SELECT article_id FROM c)"""

# The postings of the search table after its last changes.
REFRESHED_POSTINGS_SQL = f"""WITH c AS ({_last_change('search_id')}),
refreshed AS (
  SELECT search_id, title, author, feed, body FROM c WHERE is_deleted IS DISTINCT FROM 1
  UNION ALL
  SELECT search_id, title, author, feed, body FROM search_docs WHERE search_id NOT IN (SELECT search_id FROM c)
)
SELECT * FROM ({POSTINGS_SQL.replace('FROM search_docs', 'FROM refreshed')})"""
