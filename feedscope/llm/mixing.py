"""Mix sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a token budget. A budget of 1.4 times a source's size means
one complete epoch of all its documents and a weighted sample without
replacement for the remaining 0.4: each document draws the exponential key
``-ln(u) / quality``, documents are taken in order of the key, and the one at
the edge of the budget gives only the words still missing. ``u`` is a hash of
the id, so reruns draw the same mix.

The prefix sums never sort a whole source in one task. Keys fall into narrow
logarithmic buckets (256 per doubling, each holding well under a hundredth of
a source); sums per bucket place the budget's edge, and only rows of one
bucket are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_quality(text: Column, size: Column) -> Column:
    """A weight in (0, 1]: 1 where words are about as long as in ordinary prose."""
    length = F.coalesce(F.char_length(text), F.lit(0)) / F.greatest(size, F.lit(1))
    return 1 / (1 + F.abs(length - 6) / 6)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Budget per source from (source, source_size).

    Sources in code-point order (null last) take the weights in turn and
    divide ``share`` times the total size. No source gets more than ``cap``
    times its size; what it leaves goes to the others by weight, so the budget
    of every source below its cap is the same ``level`` times its weight.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(ordered) - 1) % len(weights)))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    limit = cap * F.col("source_size")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    capped = F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    uncapped = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - capped) / uncapped
    rows = rows.withColumn("level", F.when(level <= limit / F.col("weight"), level))
    level = F.max("level").over(everything)
    return rows.select(
        "source", "source_size", F.least(limit, F.coalesce(level * F.col("weight"), limit)).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    quality: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``docs`` has doc_id, text and source. Returns one row per input row:
    doc_id, source, size, source_size, target (of the source), taken. A null
    or empty text has size 0 and gives nothing; a null source is a source of
    its own; repeated rows are separate documents; an empty table gives none.
    """
    size = word_count(F.col("text"))
    weight = quality if quality is not None else prose_quality(F.col("text"), F.col("size"))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2**52
    sized = kept(
        docs.select("doc_id", "source", "text", *([quality.alias("own")] if quality is not None else []))
        .withColumn("size", size)
        .withColumn("key", -F.log(uniform) / (F.col("own") if quality is not None else weight))
        .select("doc_id", "source", "size", "key", F.floor(F.log2("key") * 256).cast("int").alias("bucket")),
        "mix-sizes",
    )
    sums = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = source_targets(sums.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, cap)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0))).alias("b")
    edges = sums.join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source"))).select(
        F.col("b.source").alias("edge_source"), F.col("bucket").alias("edge_bucket"), "before", "source_size", "target"
    )
    within = (
        Window.partitionBy("source", "bucket")
        .orderBy("key", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    left = F.floor(F.col("target") - epochs * F.col("source_size")) - F.col("before") - F.col("inside")
    return (
        sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & F.col("bucket").eqNullSafe(F.col("edge_bucket")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).cast("long").alias("taken"),
        )
    )
