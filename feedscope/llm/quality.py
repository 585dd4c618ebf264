"""A text quality classifier: ordinal cumulative-link regression on hashed text.

Ratings are grades in rising order. One weight per hashed feature is shared by
all grades, and ordered thresholds cut the score's axis: the chance of a grade
above k is ``sigmoid(score - threshold[k])``. That gives an expected grade and tail
probabilities for choosing documents.

Features are the distinct words of the whole text without marks around them, the last three bytes of its
words (marks hung on words, screaming capitals) and coarse measures of repetition, capitals and
marks. A feature is a defect: it can only lower the score, so a long clean text cannot make
up for one. It gets a weight where the mean grade of the rated documents that hold it is ``TELLING``
standard errors or more below the mean of all; with more, the model would learn the documents by heart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.shingles import mix, words

BITS = 18
MIN_DOCS = 4
TELLING = 5.0
#: Rated documents, at most, that the model is fitted on.
SAMPLE = 6000
STEPS = 250

_UPPER = np.zeros(256, dtype=np.int64)
_UPPER[65:91] = 1
_MARKS = np.zeros(256, dtype=np.int64)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 1


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: (offsets, feature numbers)."""
    sizes, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for some in words(column):
        n, held = len(some.counts), some.counts
        doc = np.repeat(np.arange(n), held)
        back = [some.data[np.maximum(some.ends - k, some.starts)].astype(np.uint64) for k in (1, 2, 3)]
        tail = mix(back[0] | back[1] << np.uint64(8) | back[2] << np.uint64(16) | np.uint64(1 << 40))
        shift = np.uint64(64 - BITS)
        starts, ends = some.starts, some.ends
        for _ in range(4):  # a word without the marks around it
            ends = ends - (_MARKS[some.data[ends - 1]] & (ends - starts > 1))
            starts = starts + (_MARKS[some.data[starts]] & (ends - starts > 1))
        hashes = some.hash(starts, ends)
        numbers = np.concatenate((hashes >> shift, tail >> shift)).astype(np.int64)
        keys = np.unique(np.concatenate((doc, doc)) << BITS | numbers)
        # Shares of distinct words, capitals and marks, in eight steps each.
        distinct = np.bincount(np.unique(doc << BITS | (hashes >> shift).astype(np.int64)) >> BITS, minlength=n)
        length = np.bincount(doc, some.ends - some.starts, n)
        count = {name: np.concatenate(([0], np.cumsum(table[some.data]))) for name, table in (("u", _UPPER), ("m", _MARKS))}
        shares = [distinct / np.maximum(held, 1)]
        shares += [np.bincount(doc, c[some.ends] - c[some.starts], n) / np.maximum(length, 1) for c in count.values()]
        coarse = [mix(np.minimum(8 * s**0.5, 7).astype(np.uint64) + np.uint64(100 * k + 7)) >> shift for k, s in enumerate(shares)]
        extra = np.concatenate([np.arange(n) << BITS | c.astype(np.int64) for c in coarse])
        keys = np.unique(np.concatenate((keys, extra)))
        sizes.append(np.bincount(keys >> BITS, minlength=n))
        parts.append(keys & ((1 << BITS) - 1))
    return np.cumsum(np.concatenate(sizes)), np.concatenate(parts)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, offsets: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Chance of each text to be graded above 0, above 1, and so on."""
        sums = np.concatenate(([0.0], np.cumsum(self.weights[numbers], dtype=np.float64)))
        score = sums[offsets[1:]] - sums[offsets[:-1]]
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def fit(offsets: np.ndarray, numbers: np.ndarray, grades: np.ndarray, levels: int, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood by full-batch Adam steps, with ordered thresholds."""
    held = np.bincount(numbers, minlength=1 << BITS)
    centred = grades - (grades.mean() if len(grades) else 0)
    total = np.bincount(numbers, np.repeat(centred, np.diff(offsets)), 1 << BITS)
    error = np.sqrt(held * (1 - held / max(len(grades), 1))) * centred.std() if len(grades) else held
    use = ((held >= MIN_DOCS) & (-total >= TELLING * error) & (error > 0))[numbers]
    doc = np.repeat(np.arange(len(grades)), np.diff(offsets))[use]
    names, column = np.unique(numbers[use], return_inverse=True)
    n, size = max(len(grades), 1), len(names)
    # The first threshold and the logarithms of the gaps follow the weights.
    x = np.zeros(size + levels - 1)
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        gaps = np.exp(x[size + 1:])
        thresholds = x[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(doc, x[:size][column], len(grades))
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        tail = np.hstack((np.ones((len(grades), 1)), above, np.zeros((len(grades), 1))))
        each = np.arange(len(grades))
        high, low = tail[each, grades], tail[each, grades + 1]
        # d log(high - low) / d (score - threshold) at the two edges of the grade
        share = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / share, low * (1 - low) / share
        slope = np.zeros(levels - 1)
        np.subtract.at(slope, grades[grades > 0] - 1, up[grades > 0])
        np.add.at(slope, grades[grades < levels - 1], down[grades < levels - 1])
        gradient = np.empty_like(x)
        gradient[:size] = np.bincount(column, (up - down)[doc], size) / n
        slope /= n
        gradient[size] = slope.sum()
        gradient[size + 1:] = np.cumsum(slope[::-1])[::-1][1:] * gaps
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        rate = 0.05 / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        x += rate * first / (1 - 0.9**step)
        # Weights stay at or below zero; the penalty leaves only those that tell grades apart.
        x[:size] = np.minimum(x[:size] + penalty * rate[:size], 0)
    weights = np.zeros(1 << BITS, np.float32)
    weights[names] = x[:size]
    return OrdinalModel(weights, x[size] + np.concatenate(([0.0], np.cumsum(np.exp(x[size + 1:])))))


def fit_ratings(docs: DataFrame, ratings: DataFrame, levels: int, sample: int = SAMPLE) -> OrdinalModel:
    """Fit on at most ``sample`` documents that ``ratings`` (doc_id, grade) covers,
    chosen by a hash of their id. Grades that are null or out of range are left out."""
    rated = ratings.where(F.col("grade").between(0, levels - 1)).select("doc_id", F.col("grade").cast("int"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, numbers = features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(numbers.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], ["grade", "features"])

    found = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id")
    table = found.mapInArrow(read, "grade int, features array<int>").toArrow().combine_chunks()
    lists = table.column("features").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    grades = table.column("grade").to_numpy().astype(np.int64)
    offsets = lists.offsets.to_numpy().astype(np.int64) if len(grades) else np.zeros(1, np.int64)
    return fit(offsets - offsets[0], lists.flatten().to_numpy().astype(np.int64), grades, levels)


def grade_documents(docs: DataFrame, model: OrdinalModel, keep: float = 0.6) -> DataFrame:
    """Grade every document and choose those likely to have the highest grade.

    Returns doc_id, expected_grade, above (the tail probabilities) and selected:
    whether the last tail probability reaches ``keep``. A null or empty text is graded by
    its coarse measures alone. Rows may repeat; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(*features(batch.column("text")))
            bounds = pa.array((np.arange(len(above) + 1) * above.shape[1]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(above.sum(1)), pa.ListArray.from_arrays(bounds, pa.array(above.reshape(-1))),
                 pa.array(above[:, -1] >= keep)],
                ["doc_id", "expected_grade", "above", "selected"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        grade, "doc_id long, expected_grade double, above array<double>, selected boolean"
    )


def keep_good(docs: DataFrame, model: OrdinalModel, keep: float = 0.6) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is likely to have the highest grade."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = shared.value.above(*features(batch.column("text")))
            yield batch.filter(pa.array(above[:, -1] >= keep))

    return docs.mapInArrow(choose, docs.schema)


def clean_grades(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 for toxic text, 1 for poor text, 2 for good and clean
    text. Toxic text is lowest, as its defects add up without limit."""
    toxic, good = F.col("toxic"), F.col("quality")
    return labels.select("doc_id", F.when(toxic == 1, 0).when(good == 0, 1).when((good == 1) & (toxic == 0), 2).alias("grade"))
