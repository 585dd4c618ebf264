"""Filters, matchers, postings, aggregates, content, lookups and records."""

from .match import (
    all_of,
    any_of,
    but_not,
    in_fields,
    index_ids,
    near,
    phrase,
    prefix,
    scan_ids,
    starts_with,
    term,
)

__all__ = [
    "all_of",
    "any_of",
    "but_not",
    "in_fields",
    "index_ids",
    "near",
    "phrase",
    "prefix",
    "scan_ids",
    "starts_with",
    "term",
]
