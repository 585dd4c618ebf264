"""Turn a folder of documents into packed training sequences.

Stages run in order; each gets the documents that the one before kept, written as
Parquet in between, and all but the last return them with their columns:

1. quality: a classifier fitted on the folder's labels drops poor and toxic texts
2. exact copies: of equal texts, the row with the largest id stays
3. near copies: of documents linked by shingle similarity, the one with the smallest id stays
4. mix: sources are brought to their target weights; documents may repeat or go
5. packing: token pieces in sequences of at most 2048 ids
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import exact_dedup, mixing, near_dedup, packing, quality
from feedscope.llm.tables import kept, read


def _free(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` is called so."""
    while name in docs.columns:
        name += "_"
    return name


def _one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], group: str, choice: Column) -> DataFrame:
    """The chosen row of each group. As ids may be null or repeat, ``groups`` gets
    every row under a key of its own, made from the row's place in its file."""
    key = _free(docs, "row_key")
    rows = docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(key))
    found = groups(rows.select(F.col(key).alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("row_key"), F.col(group).alias("row_group"))
    chosen = rows.select(F.col(key).alias("row_key"), "doc_id").join(found, "row_key").groupBy("row_group").agg(choice.alias("chosen"))
    chosen = chosen.select(F.col("chosen.row_key").alias(key))
    return rows.join(chosen, key, "left_semi").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents likely to be good and clean by the labelled ones."""
    model = quality.fit_ratings(docs, quality.clean_grades(read(spark, sf_dir, "labels")), levels=3)
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _one_of_each(docs, exact_dedup.exact_duplicates, "keep_id", F.max(F.struct("doc_id", "row_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of similar texts."""
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    return _one_of_each(docs, near_dedup.near_duplicates, "component_id", smallest)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it; the one at the edge of a source's
    budget counts where half of it or more is taken. Documents without words stay once,
    and rows that share an id are taken equally often."""
    wanted, times, time = (_free(docs, name) for name in ("wanted", "times", "time"))
    taken = mixing.mix_sources(docs).groupBy("doc_id").agg(
        F.max(F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))).cast("int").alias("times")
    )
    taken = taken.where("times > 0").select(F.col("doc_id").alias(wanted), F.col("times").alias(times))
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(wanted)))
    return rows.withColumn(time, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their sequence and place in it."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
