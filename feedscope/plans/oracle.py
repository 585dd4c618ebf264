"""Which SQL statement states which job's result (default parameters)."""

from __future__ import annotations

from . import job_sql as q


def statements() -> dict[str, str]:
    return {
        "feed_counts": q.FEED_COUNTS_SQL,
        "feed_activity": q.FEED_ACTIVITY_SQL,
        "feed_counts_stream": q.FEED_COUNTS_SQL,
        "library_stats": q.LIBRARY_STATS_SQL,
        "library_stats_stream": q.LIBRARY_STATS_SQL,
        "top_feeds": q.TOP_FEEDS_SQL,
        "feed_records": q.FEED_RECORDS_SQL,
        "stats_record": q.STATS_RECORD_SQL,
        "recent_reads": q.RECENT_READS_SQL,
        "search_result_count": q.SEARCH_RESULT_COUNT_SQL,
        "article_records": q.ARTICLE_RECORDS_SQL,
        "search_digest": q.SEARCH_DIGEST_SQL,
        "search_alerts_stream": q.SEARCH_ALERTS_SQL,
        "match_counts_by_feed": q.MATCH_COUNTS_CLIMATE_SQL,
        "unsearchable_articles": q.UNSEARCHABLE_ARTICLES_SQL,
        "orphan_search_docs": q.ORPHAN_SEARCH_DOCS_SQL,
        "stale_search_docs": q.STALE_SEARCH_DOCS_SQL,
        "fetch_missing_ids": q.FETCH_MISSING_IDS_SQL,
        "tokenize_docs": q.TOKENIZE_DOCS_SQL,
        "build_postings": q.POSTINGS_SQL,
        "postings_stream": q.POSTINGS_SQL,
        "match_term": q.MATCH_TERM_CLIMATE_SQL,
        "match_and": q.MATCH_THING_AND_CHANGE_SQL,
        "match_or": q.MATCH_THING_OR_CHANGE_SQL,
        "match_not": q.MATCH_THING_NOT_THEN_SQL,
        "match_phrase": q.MATCH_PHRASE_OF_THE_SQL,
        "match_prefix": q.MATCH_PREFIX_THING_SQL,
        "match_near": q.MATCH_NEAR_CLIMATE_CHANGE_SQL,
        "match_in_field": q.MATCH_PHRASE_OF_THE_OUTSIDE_BODY_SQL,
        "match_initial": q.MATCH_INITIAL_THE_SQL,
        "search_articles": q.SEARCH_DEFAULT_SQL,
        "search_articles_indexed": q.SEARCH_DEFAULT_SQL,
        "export_search_json": q.SEARCH_DEFAULT_SQL,
        "search_by_feed": q.SEARCH_THING_IN_HOT_FEED_SQL,
        "starred_any_search": q.STARRED_CLIMATE_OR_THING_THEN_SQL,
        "search_but_not": q.THING_BUT_NOT_THEN_SQL,
        "starred_but_not_newest_five": q.STARRED_THING_BUT_NOT_THEN_SQL,
        "phrase_search": q.PHRASE_OF_THE_TOP5_SQL,
        "snippets": q.SNIPPETS_SQL,
        "feed_name_variants": q.FEED_NAME_VARIANTS_SQL,
        "words_by_month": q.WORDS_BY_MONTH_SQL,
        "refresh_articles": q.REFRESH_ARTICLES_SQL,
        "postings_refresh": q.REFRESHED_POSTINGS_SQL,
    }
