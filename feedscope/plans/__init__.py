"""User-facing queries composed from the operators, and runnable jobs."""

from .article_search import matching_articles, recent_reads, result_count, search, top_feeds

__all__ = ["matching_articles", "recent_reads", "result_count", "search", "top_feeds"]
