"""Declared schemas of the library tables.

Reading with an explicit schema avoids a schema-inference pass and pins the
types that every operator relies on (flags are nullable ints, times are Unix
seconds as longs, the page is a zlib blob).
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ARTICLES = StructType(
    [
        StructField("article_id", StringType(), False),
        StructField("title", StringType()),
        StructField("feed", StringType()),
        StructField("author", StringType()),
        StructField("url", StringType()),
        StructField("published_s", LongType()),
        StructField("read_s", LongType()),
        StructField("is_read", IntegerType()),
        StructField("is_starred", IntegerType()),
        StructField("is_archived", IntegerType()),
        StructField("summary", StringType()),
        StructField("html_zlib", BinaryType()),
        StructField("search_id", LongType()),
    ]
)

# The reader's own column names in its exports, in the order of ARTICLES.
EXPORT_NAMES = (
    "uniqueID", "title", "feedName", "author", "articleURL", "publishedDate", "mark_read_date",
    "read", "starred", "archived", "unrSummary", "CompressedHtmlBlob", "search_articles_rowid",
)

# Later saves of articles: the whole row as saved, and the text of its search row.
ARTICLE_CHANGES = StructType(
    [
        StructField("change_id", LongType(), False),
        StructField("changed_s", LongType(), False),
        StructField("is_deleted", IntegerType()),
        *ARTICLES.fields,
        StructField("body", StringType()),
    ]
)

SEARCH_DOCS = StructType(
    [
        StructField("search_id", LongType(), False),
        StructField("title", StringType()),
        StructField("author", StringType()),
        StructField("feed", StringType()),
        StructField("body", StringType()),
    ]
)

FETCH_IDS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("article_id", StringType()),
        StructField("requested_s", LongType(), False),
    ]
)

SEARCH_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("query", StringType()),
        StructField("requested_s", LongType(), False),
    ]
)

POSTINGS = StructType(
    [
        StructField("term", StringType(), False),
        StructField("search_id", LongType(), False),
        StructField("field", StringType(), False),
        StructField("positions", ArrayType(IntegerType()), False),
    ]
)

# The searchable fields of a search document, in their fixed order.
SEARCH_FIELDS = ("title", "author", "feed", "body")

# Search documents with their stored token arrays, one per field.
TOKENIZED_DOCS = StructType(
    SEARCH_DOCS.fields
    + [StructField(f"{f}_tokens", ArrayType(StringType())) for f in SEARCH_FIELDS]
)
