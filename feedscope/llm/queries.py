"""The operators run over the tables of a folder, each job as (spark, base)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import (
    chat, exact_dedup, line_dedup, mixing, near_dedup, neighbours, packing, quality, ranking, secrets, spelling,
    token_files, url_filter,
)
from feedscope.llm.tables import fresh_path, read


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document."""
    return mixing.mix_sources(read(spark, base, "documents"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read(spark, base, "documents"))


def chat_summary(turns: DataFrame) -> DataFrame:
    """Format conversations and report per conversation what the examples hold."""
    talks = chat.read_back(chat.prefix_targets(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return talks.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 ids."""
    return packing.pack_documents(read(spark, base, "documents"), _tokenizer("word_bpe_49k.json"))


def token_files_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and describe each document."""
    path = fresh_path(spark, "token-files")
    token_files.write_tokens(read(spark, base, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_files.token_summary(spark, path)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets found in every document."""
    return secrets.scan_secrets(read(spark, base, "documents"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents that share four fifths of their word shingles."""
    return near_dedup.near_duplicates(read(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest(read(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def document_grades(spark: SparkSession, base: str) -> DataFrame:
    """Expected grade of every document, from a model of the labelled ones."""
    docs = read(spark, base, "documents")
    model = quality.fit_ratings(docs, quality.clean_grades(read(spark, base, "labels")), levels=3)
    return quality.grade_documents(docs, model)


def without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without later copies of line runs that hold 50 words or more."""
    return line_dedup.delete_repeated_lines(read(spark, base, "documents"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Frequent words of documents with the more frequent word that one edit makes of them."""
    return spelling.spelling_variants(docs)


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return ranking.rank_documents(read(spark, base, "documents"), read(spark, base, "benchmark"))


#: Takes in .org pages but Spanish and some English ones of example.org, and leaves out German .com pages.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL, and the rule behind it."""
    return url_filter.judge_urls(read(spark, base, "pages"), URL_RULES)
