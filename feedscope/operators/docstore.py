"""Bucketed stores: large columns laid out for fetching a few rows by key.

Search needs the original body (for snippets) or the stored page (for full
content) of only the k rows it returns. Joining those rows to the whole
table would read the whole column. A store is partitioned into folders by
a hash bucket of its key; joining the broadcast k rows on (bucket, key) lets
Spark's dynamic partition pruning read only the buckets that hold them.
The document store keys bodies by ``search_id``; the article store keys whole
articles by ``article_id``, each once, so that jobs over all pages need not
shuffle them to drop copies.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.schema import ARTICLES
from .filters import distinct_articles

# Bytes of stored text in a bucket, about.
BUCKET_BYTES = 512 << 20
# Bytes that one task writes, about: a bucket is written in several files by as many tasks.
FILE_BYTES = 64 << 20


def bucket_count(text_bytes: int) -> int:
    """Buckets for a store holding ``text_bytes`` of (compressed) text."""
    return 1 + text_bytes // BUCKET_BYTES


def files_per_bucket(text_bytes: int) -> int:
    """Files in each bucket of a store holding ``text_bytes`` of (compressed) text."""
    return 1 + text_bytes // bucket_count(text_bytes) // FILE_BYTES


def bucket_of(search_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(search_id), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class DocStore:
    """A written store, the bucket count it was written with and its key."""

    rows: DataFrame
    buckets: int
    key: str = "search_id"

    def only(self, *columns: str) -> DocStore:
        """The same store with fewer columns beside its key."""
        return replace(self, rows=self.rows.select("bucket", self.key, *columns))

    def join_to(self, hits: DataFrame, broadcast_hits: bool = True) -> DataFrame:
        """``hits`` joined to their stored columns through the buckets."""
        keyed = hits.withColumn("bucket", bucket_of(F.col(self.key), self.buckets))
        side = F.broadcast(keyed) if broadcast_hits else keyed
        return self.rows.join(side, ["bucket", self.key]).drop("bucket")


def store_rows(df: DataFrame, buckets: int, key: str = "search_id", columns=("body",), files: int = 1) -> DataFrame:
    """``key, columns..., bucket`` arranged so that ``files`` tasks write each bucket."""
    # Buckets take the hash of the key alone, so files need another one.
    file = F.pmod(F.xxhash64(key, F.lit("file")), F.lit(files))
    return (
        df.select(key, *columns, bucket_of(F.col(key), buckets).alias("bucket"))
        .repartitionById(buckets * files, (F.col("bucket") * files + file).cast("int"))
        .sortWithinPartitions("bucket", key)
    )


def write_store(
    df: DataFrame, path: str, buckets: int, key: str = "search_id", columns=("body",), files: int = 1
) -> None:
    """Write a store of ``columns`` by ``key`` under ``path`` (one folder per bucket, with ``files`` files each).

    ``df`` must hold one row per key (de-duplicate copies first).
    """
    (
        store_rows(df, buckets, key, columns, files)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", 1_000_000)
        .partitionBy("bucket")
        .parquet(path)
    )


def read_store(spark, path: str, buckets: int, key: str = "search_id", schema: str = "search_id bigint, body string") -> DocStore:
    rows = spark.read.schema(f"{schema}, bucket int").parquet(path)
    return DocStore(rows, buckets, key)


_ARTICLE_COLUMNS = [f"{f.name} {f.dataType.simpleString()}" for f in ARTICLES.fields]


def write_article_store(articles: DataFrame, path: str, buckets: int, files: int = 1) -> None:
    """Store each article once, bucketed by ``article_id``."""
    key, *columns = ARTICLES.fieldNames()
    write_store(distinct_articles(articles.select(key, *columns)), path, buckets, key, columns, files)


def read_article_store(spark, path: str, buckets: int) -> DocStore:
    return read_store(spark, path, buckets, key="article_id", schema=", ".join(_ARTICLE_COLUMNS))
