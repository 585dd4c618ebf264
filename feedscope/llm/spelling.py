"""Spelling variants: frequent words that one edit turns into a much more frequent word.

Two different words are one inserted, deleted or replaced character apart
exactly when their common prefix and common suffix together reach the longer
length minus one. One of the two then covers half of the longer word, so words
meet under their first and their last half. Where they meet, they are laid out
as matrices of code points, padded with zeros, and blocks of rows are compared
with one another at once. Words that share a half with very many others are
dealt over tiles, and every pair of tiles is a unit of work of its own.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

#: Runs of the letters a-z and U+00C0 to U+00FF in lower-cased UTF-8.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it hands them on.
_HELD = 200_000
#: Words in a tile, and code points in a tile of very long words.
_TILE, _TILE_POINTS = 128, 1 << 18


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0).cast(pa.large_binary()):
            if text.is_valid:
                counts.update(map(itemgetter(0), _RUN.finditer(text.as_py().lower())))
            if len(counts) > _HELD:
                yield counted()
                counts.clear()
    yield counted()


def frequent_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: lower-cased runs of letters in ``text`` and how often they occur."""
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    long_enough = counted.where(F.char_length("word") >= min_letters)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _meetings(words: DataFrame) -> DataFrame:
    """Rows ``longer, unit, by_prefix, tile, word, n``: words to compare within each unit.

    ``longer`` is the length of the longer word of the pairs that a unit finds.
    """
    size = F.char_length("word")
    halves = [
        F.struct(longer.alias("longer"), F.lit(by_prefix).alias("by_prefix"),
                 F.xxhash64(longer, F.lit(by_prefix), part).alias("half"))
        for longer in (size, size + 1)
        for half in [F.floor(longer / 2).cast("int")]
        for by_prefix, part in ((True, F.left("word", half)), (False, F.right("word", half)))
    ]
    rows = words.select("word", "n", F.inline(F.array(*halves)))
    room = F.greatest(F.lit(2), F.least(F.lit(_TILE), F.floor(F.lit(_TILE_POINTS) / F.col("longer"))))
    crowded = rows.groupBy("half", "longer").agg(F.count("*").alias("held"))
    crowded = crowded.select("half", F.ceil(F.col("held") / room).alias("tiles")).where("tiles > 1")
    crowded = crowded.groupBy("half").agg(F.max("tiles").alias("tiles"))
    tiled = rows.join(crowded, "half", "left").fillna(1, ["tiles"])
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("word", F.lit("tile")), F.col("tiles")))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    unit = F.xxhash64("half", F.least("tile", "other"), F.greatest("tile", "other"))
    alone = F.col("tile") == F.col("other")
    # A row of tile -1 meets all rows of its unit, another only those of the other tile.
    return paired.select("longer", unit.alias("unit"), "by_prefix", F.when(alone, -1).otherwise(F.col("tile")).alias("tile"), "word", "n")


def _points(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros at the end."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _common(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Length of the common prefix of every row with every other."""
    same = rows[:, None, :] == others[None, :, :]
    return np.where(same.all(axis=2), rows.shape[1], same.argmin(axis=2))


def _near_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of all words one edit apart, both ways; rows come sorted by unit."""
    longer, unit, by_prefix, tile = (rows.column(name).to_numpy() for name in ("longer", "unit", "by_prefix", "tile"))
    words = rows.column("word").to_pylist()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    change = np.flatnonzero((unit[1:] != unit[:-1]) | (longer[1:] != longer[:-1])) + 1
    number = np.zeros(len(words), np.int64)
    number[change] = 1
    number = np.cumsum(number)
    ends = np.append(change, len(words))[number]
    left, right, first = [], [], 0
    while first < len(words):
        last = min(first + max(2, min(_TILE, _TILE_POINTS // int(longer[first]))), len(words))
        end = int(ends[last - 1])
        block, seen = slice(first, last), slice(first, end)
        forward, backward = _points(words[seen]), _points([word[::-1] for word in words[seen]])
        prefix = _common(forward[:last - first], forward)
        suffix = _common(backward[:last - first], backward)
        target = longer[block, None]
        near = (
            (prefix + suffix >= target - 1)
            & (number[block, None] == number[None, seen])
            & (np.maximum(sizes[block, None], sizes[None, seen]) == target)
            & ((tile[block, None] < 0) | (tile[block, None] != tile[None, seen]))
            # A pair that shares both halves counts under its prefix only.
            & ((prefix >= target // 2) == by_prefix[block, None])
            & (np.arange(first, last)[:, None] < np.arange(first, end)[None, :])
        )
        a, b = np.nonzero(near)
        left.append(a + first)
        right.append(b + first)
        first = last
    a, b = np.concatenate(left), np.concatenate(right)
    return np.concatenate((a, b)), np.concatenate((b, a))


def _best_forms(rows: pa.Table) -> pa.RecordBatch:
    """Per word with near words in these rows: their number, and the most frequent one."""
    a, b = _near_pairs(rows)
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[b], -n[b], a))
    word, first, near = np.unique(a[order], return_index=True, return_counts=True)
    form = b[order][first]
    texts = rows.column("word").combine_chunks()
    return pa.RecordBatch.from_arrays(
        [texts.take(pa.array(word)), pa.array(near), texts.take(pa.array(form)), pa.array(n[form])],
        ["word", "n_near", "form", "form_n"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        unit = rows.column("unit").to_numpy()
        # The last unit may go on in the next batch.
        same = np.flatnonzero(unit != unit[-1]) if len(unit) else np.zeros(0, np.int64)
        whole = int(same[-1]) + 1 if len(same) else 0
        if whole:
            yield _best_forms(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None and len(rest):
        yield _best_forms(rest)


def _roots(links: DataFrame, ratio: int) -> DataFrame:
    """``word, root``: the end of each word's chain of forms.

    A form occurs at least ``ratio`` times as often as its word, so the longest
    chain is known from the largest count; each step doubles the way covered.
    """
    top = links.agg(F.max("form_n")).first()[0] or 1
    longest = math.floor(math.log(top, ratio)) + 1
    roots = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        roots = kept(roots, "word-roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every frequent word of ``docs``.

    A word's form is the most frequent word one edit away (of equally frequent
    ones the first in code-point order), if it occurs at least ``ratio`` times as
    often; otherwise ``form`` and ``form_n`` are null. ``root`` follows the forms
    to the last one. ``n_near`` counts all frequent words one edit away.

    Null and empty texts hold no words, and long texts are read whole. Repeated
    rows count each time. A table without frequent words gives an empty result,
    and columns other than ``text`` are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must occur at least twice as often as its word")
    words = kept(frequent_words(docs, min_letters, min_count), "frequent-words")
    meetings = _meetings(words).repartition("unit").sortWithinPartitions("longer", "unit")
    near = meetings.mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    most = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
    enough = -F.col("most.less") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(enough, F.col("most.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("most.less")).alias("form_n"),
    )
    found = kept(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL"), ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
