"""Table schemas, readers and writers."""

from .schema import ARTICLES, FETCH_IDS, POSTINGS, SEARCH_DOCS, SEARCH_FIELDS
from .tables import (
    exists,
    is_dir,
    library,
    read_articles,
    read_fetch_ids,
    read_postings,
    read_search_docs,
    spread,
    table_path,
    version,
)
from .sinks import shared_dir, write_json_lines, write_postings, write_table

__all__ = [
    "ARTICLES",
    "FETCH_IDS",
    "POSTINGS",
    "SEARCH_DOCS",
    "SEARCH_FIELDS",
    "exists",
    "is_dir",
    "library",
    "read_articles",
    "read_fetch_ids",
    "read_postings",
    "read_search_docs",
    "shared_dir",
    "spread",
    "table_path",
    "version",
    "write_json_lines",
    "write_postings",
    "write_table",
]
