"""Postings laid out by time, so that a search can stop once its newest hits are certain.

Search documents are dealt to parts by the time of their newest article: part 0
holds the newest, the last part those without a time. After the first parts are
read, every match that is not older than they reach is known. If those already
fill the wanted number of rows, older parts cannot change the result and are not
read; otherwise the search takes in twice as many parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import schema
from .bitmaps import term_bits, term_counts
from .filters import live

#: Bytes of postings in a part, about.
PART_BYTES = 1 << 30


def newest_times(articles: DataFrame) -> DataFrame:
    """``search_id, newest``: the time of the newest live article of each search row."""
    rows = live(articles).where(F.col("search_id").isNotNull())
    return rows.groupBy("search_id").agg(F.max("published_s").alias("newest"))


def part_of(newest: Column, bounds: list[int]) -> Column:
    """The number of the part for a time; ``bounds`` are the parts' oldest times, falling."""
    later = F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b > newest)
    return F.when(newest.isNull(), F.lit(len(bounds))).otherwise(F.size(later)).cast("int")


def part_bounds(times: DataFrame, parts: int) -> list[int]:
    """Times that split the dated search rows into about ``parts`` equal parts, falling.

    The last bound is the oldest time there is, so every dated row has a part.
    """
    shares = [1 - i / parts for i in range(1, parts)]
    found = times.agg(
        F.min("newest"), F.percentile_approx("newest", shares or [0.5], 10_000)
    ).first()
    if found[0] is None:
        return []
    return sorted({found[0], *(found[1] if shares else [])}, reverse=True)


@dataclass(frozen=True)
class TimedPostings:
    """Postings and their term bits with a ``part`` column, the oldest time of each dated part,
    and the dictionary of terms with their numbers of documents."""

    rows: DataFrame
    bits: DataFrame
    bounds: list[int]
    terms: DataFrame

    def newest(self, parts: int) -> tuple[DataFrame, DataFrame]:
        """The postings and term bits of the newest ``parts`` parts."""
        return tuple(table.where(F.col("part") < parts).drop("part") for table in (self.rows, self.bits))


def write_timed(postings: DataFrame, articles: DataFrame, path: str, parts: int) -> None:
    """Write ``postings`` in parts by time under ``path``, each sorted by term.

    Postings of search rows without a live article are left out: no search
    returns them.
    """
    times = newest_times(articles)
    bounds = part_bounds(times, parts)
    rows = postings.join(times, "search_id").withColumn("part", part_of(F.col("newest"), bounds)).drop("newest")
    rows.orderBy("part", "term", "search_id", "field").write.mode("overwrite").partitionBy("part").parquet(f"{path}/rows")
    spark = postings.sparkSession
    bits = term_bits(_rows(spark, path), "part").orderBy("part", "term", "field", "block")
    bits.write.mode("overwrite").partitionBy("part").parquet(f"{path}/bits")
    term_counts(_bits(spark, path)).write.mode("overwrite").parquet(f"{path}/terms")
    bounds = spark.createDataFrame([(b,) for b in bounds], "oldest long")
    bounds.coalesce(1).write.mode("overwrite").parquet(f"{path}/bounds")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.POSTINGS.fields)
    return spark.read.schema(f"{columns}, part int").parquet(f"{path}/rows")


def _bits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term string, field string, block long, bits long, part int").parquet(f"{path}/bits")


def read_timed(spark: SparkSession, path: str) -> TimedPostings:
    bounds = [r[0] for r in spark.read.schema("oldest long").parquet(f"{path}/bounds").collect()]
    terms = spark.read.schema("term string, field string, documents long").parquet(f"{path}/terms")
    return TimedPostings(_rows(spark, path), _bits(spark, path), sorted(bounds, reverse=True), terms)
