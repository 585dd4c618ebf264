"""Delete repeated runs of lines by a suffix array over line ids.

Lines become ids, and the ids that follow a line are its suffix. Prefix doubling
names the first 1, 2, 4, ... lines of every suffix: the name of twice as many lines
is made from two names of the step before. Names are hashes, so equal line runs
get equal names wherever they stand, and no step needs a global sort.

The prefixes of a suffix that matter start with the one whose last line completes
``least`` words and end before the one whose lines after the first hold as many.
The suffixes that agree on such a prefix form one interval of the suffix array. Its
first place (smallest doc_id, then text hash and line) stays, and the lines are deleted at
every other. Together these intervals cover each common prefix with an earlier copy
to its end: of a longer run, every line either completes ``least`` words with the
lines after it, or stands in the shortest prefix that ends with the run and holds
as many. Blank lines neither count nor break a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.mixing import WORD
from feedscope.llm.tables import kept


def _doubled(names: Column, step: int) -> Column:
    """Names of twice ``step`` lines, for every line with as many after it."""
    starts = F.sequence(F.lit(0), F.size(names) - step - 1)
    both = F.transform(starts, lambda i: F.xxhash64(F.get(names, i), F.get(names, i + step)))
    return F.when(F.size(names) > step, both).otherwise(F.array().cast("array<long>"))


def repeated_runs(docs: DataFrame, least: int = 50) -> DataFrame:
    """Runs to delete from documents (doc_id, text): doc_id, text_hash, line (from 0,
    blank lines not counted) and lines."""
    line = F.split(F.coalesce("text", F.lit("")), "\n")
    held = F.filter(F.transform(line, lambda x: F.struct(
        F.xxhash64(x).alias("id"), F.regexp_count(x, F.lit(WORD)).alias("words")
    )), lambda x: x["words"] > 0)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), held.alias("held")).where(F.size("held") > 0)
    rows = rows.select("doc_id", "text_hash", F.col("held.id").alias("n0"), F.col("held.words").alias("words"))
    levels = least.bit_length()
    for k in range(1, levels):
        rows = rows.withColumn(f"n{k}", _doubled(F.col(f"n{k - 1}"), 2 ** (k - 1)))
    names = F.array(*[f"n{k}" for k in range(levels)])

    def reach(i: Column) -> Column:
        """Lines from i on that first hold ``least`` words; null if the text ends before."""
        start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
        end = F.aggregate(
            F.slice("words", i + 1, F.lit(least)), start,
            lambda s, w: F.when(s["words"] >= least, s).otherwise(
                F.struct((s["words"] + w).alias("words"), (s["lines"] + 1).alias("lines"))
            ),
        )
        return F.when(end["words"] >= least, end["lines"])

    def prefixes(i: Column) -> Column:
        """Lengths of the prefixes from line i that matter."""
        shortest = F.get("reach", i)
        longest = F.coalesce(F.get("reach", i + 1), F.size("reach") - i)
        return F.transform(
            F.sequence(shortest, F.greatest(shortest, longest)), lambda n: F.struct(i.alias("line"), n.alias("lines"))
        )

    places = F.sequence(F.lit(0), F.size("words") - 1)
    rows = rows.select("doc_id", "text_hash", names.alias("names"), F.transform(places, reach).alias("reach"))
    starts = F.filter(F.sequence(F.lit(0), F.size("reach") - 1), lambda i: F.get("reach", i).isNotNull())
    level = F.floor(F.log2("lines")).cast("int")
    rows = rows.select("doc_id", "text_hash", "names", F.explode(F.flatten(F.transform(starts, prefixes))).alias("s")).select(
        "doc_id", "text_hash", "names", "s.*"
    )
    # Two names that overlap cover a run of any length.
    name = F.get("names", level)
    power = F.pow(F.lit(2), level).cast("int")
    runs = rows.select(
        "doc_id", "text_hash", "line", "lines",
        F.xxhash64("lines", F.get(name, F.col("line")), F.get(name, F.col("line") + F.col("lines") - power)).alias("run"),
    )
    runs = kept(runs, "line-runs")
    place = F.struct("doc_id", "text_hash", "line")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    return runs.join(first.where("copies > 1"), "run").where(
        ~place.eqNullSafe(F.col("first"))
    ).select("doc_id", "text_hash", "line", "lines")


def delete_repeated_lines(docs: DataFrame, least: int = 50) -> DataFrame:
    """Documents without later copies of line runs of ``least`` words or more.

    Returns a row per input row: doc_id, text and removed_lines. A null or empty
    text stays as it is; rows with equal ids and texts count as one document whose
    copies lose the same lines; ids order the copies, null first.
    """
    runs = repeated_runs(docs, least)
    gone = runs.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence(F.col("line"), F.col("line") + F.col("lines") - 1)
    ))).alias("gone"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    return docs.select("doc_id", "text").join(gone, same, "left").select(
        "doc_id", _rest().alias("text"), F.size(F.coalesce("gone", F.array().cast("array<int>"))).alias("removed_lines")
    )


def _rest() -> Column:
    """The text without the lines numbered in ``gone``, which counts lines that hold words."""
    lines = F.split("text", "\n")
    full = F.filter(
        F.transform(lines, lambda x, i: F.when(x.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull()
    )
    places = F.filter(full, lambda i, number: F.array_contains("gone", number))
    # As an array's only element, the places are found once per text and not once per line.
    rest = F.transform(F.array(places), lambda p: F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(p, i)), "\n"))
    return F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.get(rest, F.lit(0)))
