"""Column expressions: tokens, dates, labels, HTML text and snippets."""

from .columns import has_html, nonempty, preview, starred_label, status_label, utc_text
from .snippet import snippet
from .text import fold, fold_text, padded, tokenize_text, tokens

__all__ = [
    "fold",
    "fold_text",
    "has_html",
    "nonempty",
    "padded",
    "preview",
    "snippet",
    "starred_label",
    "status_label",
    "tokenize_text",
    "tokens",
    "utc_text",
]
