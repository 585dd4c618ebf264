"""Readers for the library tables.

Each reader takes a path (any Spark-readable location) and applies the
declared schema, so a wrong file type or an absent column fails at read time
instead of deep in a query. Parquet is the default format; other Spark
sources can be named.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schema


def _read(spark: SparkSession, path: str, struct, fmt: str) -> DataFrame:
    # With a declared schema, Spark reads an absent column as NULL; formats
    # that store their column names are asked for them first (one footer).
    if fmt in ("parquet", "orc"):
        _require(spark.read.format(fmt).load(path), struct.fieldNames(), path)
    return spark.read.format(fmt).schema(struct).load(path)


def _require(df: DataFrame, names: Sequence[str], where: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"{where} lacks the columns {', '.join(missing)}")


def read_articles(
    spark: SparkSession, path: str, fmt: str = "parquet", names: Sequence[str] | None = None
) -> DataFrame:
    """The articles table with the declared schema.

    ``names`` gives the file's own column names, in the order of the declared
    ones; see :func:`import_articles`.
    """
    if names is not None:
        return import_articles(spark.read.format(fmt).load(path), names)
    return _read(spark, path, schema.ARTICLES, fmt)


def import_articles(export: DataFrame, names: Sequence[str] = schema.EXPORT_NAMES) -> DataFrame:
    """An export of the reader's article table as the articles table.

    ``names`` are the export's names for the articles columns, in their order;
    the default is the reader's own. Columns are found by name and others
    dropped; rows and values stay as they are. An absent column raises an error.
    """
    _require(export, names, "the export")
    fields = zip(schema.ARTICLES.fields, names, strict=True)
    return export.select([F.col(f"`{name}`").cast(f.dataType).alias(f.name) for f, name in fields])


def read_article_changes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Later saves of articles: one row per save or deletion."""
    return _read(spark, path, schema.ARTICLE_CHANGES, fmt)


def read_search_docs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The full-text table: one row per searchable document."""
    return _read(spark, path, schema.SEARCH_DOCS, fmt)


def read_fetch_ids(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Fetch requests: request id, requested article id and request time."""
    return _read(spark, path, schema.FETCH_IDS, fmt)


def read_search_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Search requests: request id, the text typed and request time."""
    return _read(spark, path, schema.SEARCH_REQUESTS, fmt)


def read_postings(spark: SparkSession, path: str) -> DataFrame:
    """A postings table written by :func:`feedscope.sources.sinks.write_postings`."""
    # Only the declared columns: a table appended per batch also has a
    # partition column for the batch folders.
    df = spark.read.schema(schema.POSTINGS).parquet(path)
    return df.select([f.name for f in schema.POSTINGS.fields])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def library(spark: SparkSession, base_dir: str):
    """Read ``articles`` and ``search_docs`` from a folder of Parquet tables."""
    return (
        read_articles(spark, table_path(base_dir, "articles")),
        read_search_docs(spark, table_path(base_dir, "search_docs")),
    )


def _bytes(text: str) -> int:
    units = {"b": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = text.strip().lower().rstrip("b") or "0"
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def spread(df: DataFrame) -> DataFrame:
    """Make sure CPU-heavy text work gets at least one task per core.

    A table stored as a few small files is read by a few tasks; tokenizing or
    inflating it there would leave the other cores idle. When the scanned
    files are fewer than the cluster's default parallelism and too small to
    be split that many ways, rows are dealt round-robin over that many
    partitions. Large inputs, which already yield many splits, are left as
    they are (no extra shuffle).
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not files or len(files) >= target:
        return df
    split = _bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    total = 0
    for f in files:
        fs, hpath = _filesystem(spark, f)
        total += fs.getFileStatus(hpath).getLen()
    if total >= split * target:
        return df
    return df.repartition(target)


def where_dealt(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of a repartitioned table that meet a costly condition, tested after the shuffle.

    Spark tests a plain condition before the shuffle, in the tasks that read the
    files, which may be a single one. A condition that mentions the task stays after it.
    """
    return df.where(F.when(F.spark_partition_id() >= 0, condition))


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder (of any Hadoop-supported file system)."""
    fs, hpath = _filesystem(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it does not exist."""
    fs, hpath = _filesystem(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]


def version(spark: SparkSession, path: str) -> str:
    """A short marker that differs after every write to a table.

    Tables derived from it (such as postings) are stored under the marker, so
    they are rebuilt after any change. It is the time and size of a single
    file, and of a folder those of the ``_SUCCESS`` file that Spark writes
    last. A folder without that file is marked by the names, times and sizes of
    all its files, as object stores keep no time for folders.
    """
    fs, hpath = _filesystem(spark, path)
    _, done = _filesystem(spark, f"{path}/_SUCCESS")
    status = fs.getFileStatus(hpath)
    if status.isDirectory() and fs.exists(done):
        status = fs.getFileStatus(done)
    if not status.isDirectory():
        return f"{status.getModificationTime()}-{status.getLen()}"
    marks, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next()
        marks.append(f"{file.getPath()} {file.getModificationTime()} {file.getLen()}")
    return hashlib.sha1("\n".join(sorted(marks)).encode()).hexdigest()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder tree)."""
    fs, hpath = _filesystem(spark, path)
    return int(fs.getContentSummary(hpath).getLength())
