"""Turning stored pages (zlib-compressed UTF-8 HTML) into plain text.

Spark has no zlib inflate and no HTML entity decoder, so these run as
Arrow-batched pandas UDFs. Each row is a few lines of Python; Spark spreads
the rows over the executors. A page that cannot be read gives NULL for its
own row and never fails the task.

Text rules, in order: every tag (``<``, one or more characters other than
``<`` taken as few as possible, ``>``) becomes one space; HTML5 character
references are decoded; each run of white space (Unicode white space and
U+001C to U+001F, as Python's ``str.split``) becomes one space; both ends are
trimmed. This is deliberately not an HTML parser: script and style text
stays, and ``&lt;b&gt;`` becomes ``<b>``.
"""

from __future__ import annotations

import html as _html
import re
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_TAG = re.compile(r"<[^<]+?>")

# Ship this module's functions to Python workers by value, so executors do
# not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inflate_bytes(blob: bytes | None) -> tuple[str | None, str | None]:
    """(html, problem): problem is ``inflate`` or ``utf8`` when html is NULL."""
    if blob is None or len(blob) == 0:
        return None, None
    try:
        raw = zlib.decompress(blob)
    except (zlib.error, ValueError):
        return None, "inflate"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "utf8"


def text_of_html(page: str | None) -> str | None:
    """Plain text of an HTML string by the tag, entity and white-space rules."""
    if page is None:
        return None
    return " ".join(_html.unescape(_TAG.sub(" ", page)).split())


@pandas_udf(StringType())
def inflate_html(blob: pd.Series) -> pd.Series:
    """Inflated, strictly UTF-8-decoded page; NULL when that fails."""
    return blob.map(lambda b: inflate_bytes(b)[0], na_action="ignore")


@pandas_udf(StringType())
def html_to_text(page: pd.Series) -> pd.Series:
    """Plain text of an HTML column; NULL stays NULL and the text may be empty."""
    return page.map(text_of_html, na_action="ignore")


@pandas_udf(StringType())
def blob_text(blob: pd.Series) -> pd.Series:
    """Plain text of a stored page in one Python pass (inflate, then text)."""
    return blob.map(lambda b: text_of_html(inflate_bytes(b)[0]), na_action="ignore")


@pandas_udf(StringType())
def blob_problem(blob: pd.Series) -> pd.Series:
    """``inflate`` or ``utf8`` for an unreadable non-empty page, else NULL."""
    return blob.map(lambda b: inflate_bytes(b)[1], na_action="ignore")


def page_text(blob: Column) -> Column:
    """Column form of :func:`blob_text`."""
    return blob_text(blob)
