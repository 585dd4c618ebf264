"""Ranked search of a set of items over all documents, pipelined by term.

The items' terms are dealt to a few owners, rare terms first, each owner holding
about as many postings. Bundles of items pass the owners one after another. With
each item travel the documents it has met and their scores so far; an owner is
cogrouped with the bundles and adds what its terms contribute. All contributions
are integers, so their order does not matter.

Documents are split into blocks, and a bundle visits each block on its own, so
neither a frequent term nor a popular item gathers in one task. On the way, a
document leaves an item once the terms still to come cannot lift it to the
item's k-th best score within the block. So it never was among the results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

#: Letters and digits in lower-cased UTF-8; every character beyond ASCII counts as one.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
OWNERS = 4
BLOCK_DOCS, BUNDLE_ITEMS = 8192, 256
#: Bytes of item text whose distinct terms the driver and each Python worker hold
#: at a time. More items are searched in several passes.
PASS_BYTES = 64 << 20
#: No document adds more than this for one term of weight 1.
_MOST = 1_000_000


def _terms(text: bytes | None) -> Counter[bytes]:
    return Counter(map(itemgetter(0), _TERM.finditer(text.lower()))) if text else Counter()


def _count_terms(shared) -> Callable:
    """Rows ``row, id, text`` to ``row, id, n, terms, times``: the number of all
    terms, and the known ones by number with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                found = _terms(text.as_py())
                sizes.append(found.total())
                for term in found.keys() & numbers.keys():
                    terms.append(numbers[term])
                    times.append(found[term])
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(sizes, pa.int64()), *lists],
                ["row", "id", "n", "terms", "times"],
            )

    return count


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = set().union(*(_terms(text.as_py()) for text in batch.column("text").cast(pa.large_binary())))
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary())], ["term"])


class _Plan(NamedTuple):
    """What every owner knows: per term its weight and owner, and the corpus totals."""

    weights: np.ndarray
    owners: np.ndarray
    documents: int
    terms: int


def _plan(docs: DataFrame, size: int) -> _Plan:
    total = docs.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    for term, count in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * df + 1))) for df in held.tolist()]
    order = np.argsort(held, kind="stable")
    before = np.cumsum(held[order]) - held[order]
    owners = np.zeros(size, np.int8)
    owners[order] = before * OWNERS // max(int(held.sum()), 1)
    return _Plan(np.array(weights, np.int64), owners, *total)


def _spans(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, values) of a list column."""
    lists = lists.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0], lists.flatten().to_numpy()


def _owned(shared, owner: int) -> Callable:
    """Postings of one owner's terms: per document the terms and what each adds for weight 1."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            offsets, terms = _spans(table.column("terms"))
            times = _spans(table.column("times"))[1].astype(np.int64)
            n = np.repeat(table.column("n").to_numpy(), np.diff(offsets))
            length = 100 - 25 + 25 * n * plan.documents // max(plan.terms, 1)
            adds = 1_000_000_000 * times // (1000 * times + 12 * length)
            mine = plan.owners[terms] == owner
            ends = np.concatenate(([0], np.cumsum(mine)))[offsets].astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[mine].astype(np.int32))) for v in (terms, adds)]
            rows = pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("bundle", "block", "row", "id")), *lists],
                ["bundle", "block", "row", "id", "terms", "adds"],
            )
            yield rows.filter(pa.array(np.diff(ends) > 0))

    return select


_BUNDLE = (
    "bundle int, block int, item_row long, item_id long, terms array<int>, times array<int>, "
    "open boolean, rows array<long>, ids array<long>, scores array<long>"
)


def _add(shared, owner: int, k: int) -> Callable:
    """One owner's step: add its terms' contributions to the items of a bundle."""

    def add(items: pa.Table, postings: pa.Table) -> pa.Table:
        plan = shared.value
        if not len(items):
            return items
        offsets, terms = _spans(postings.column("terms")) if len(postings) else (np.zeros(1, int), np.zeros(0, int))
        adds = _spans(postings.column("adds"))[1].astype(np.int64) if len(postings) else np.zeros(0, np.int64)
        met_ends, met = _spans(items.column("rows"))
        met_scores = _spans(items.column("scores"))[1]
        # Every document of the block that counts here gets a place.
        rows = np.concatenate((postings.column("row").to_numpy(), met))
        ids = np.concatenate((_ids(postings.column("id")), _ids(items.column("ids").combine_chunks().flatten())))
        rows, first, place = np.unique(rows, return_index=True, return_inverse=True)
        ids = ids[first]
        met = place[len(postings):]
        order = np.argsort(terms, kind="stable")
        terms, adds = terms[order], adds[order]
        places = np.repeat(place[:len(postings)], np.diff(offsets))[order]
        kept_ends, parts, still_open = [0], [], []
        wanted_ends, wanted = _spans(items.column("terms"))
        times = _spans(items.column("times"))[1].astype(np.int64)
        for i, is_open in enumerate(items.column("open").to_pylist()):
            score = np.zeros(len(rows), np.int64)
            mine = met[met_ends[i]:met_ends[i + 1]]
            score[mine] = met_scores[met_ends[i]:met_ends[i + 1]]
            own = slice(wanted_ends[i], wanted_ends[i + 1])
            gain = plan.weights[wanted[own]] * times[own]
            here = plan.owners[wanted[own]] == owner
            starts, stops = (np.searchsorted(terms, wanted[own][here], side) for side in ("left", "right"))
            for a, b, g in zip(starts.tolist(), stops.tolist(), gain[here].tolist()):
                score[places[a:b]] += g * adds[a:b]
            found = np.flatnonzero(score) if is_open else np.sort(mine)
            to_come = int(gain[plan.owners[wanted[own]] > owner].sum()) * _MOST
            if len(found) > k:
                least = np.partition(score[found], -k)[-k]
                found = found[score[found] + to_come >= least]
                is_open = is_open and to_come >= least
            if owner == OWNERS - 1:
                found = found[np.lexsort((ids[found], -score[found]))[:k]]
            parts.append((rows[found], ids[found], score[found]))
            kept_ends.append(kept_ends[-1] + len(found))
            still_open.append(is_open)
        out = {name: items.column(name) for name in ("bundle", "block", "item_row", "item_id", "terms", "times")}
        out["open"] = pa.array(still_open)
        for name, values in zip(("rows", "ids", "scores"), zip(*parts)):
            flat = np.concatenate(values)
            flat = pa.array(flat, mask=flat == _NO_ID if name == "ids" else None)
            out[name] = pa.ListArray.from_arrays(pa.array(kept_ends, pa.int32()), flat)
        return pa.table(out)

    return add


#: Stands for a null id: such documents come last among equals.
_NO_ID = np.iinfo(np.int64).max


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.fill_null(_NO_ID).to_numpy()


def _numbered(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), "text")


def _search(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    terms = items.select("text").mapInArrow(_distinct_terms, "term binary").distinct().collect()
    numbers = context.broadcast({bytes(term): i for i, (term,) in enumerate(terms)})
    schema = "row long, id long, n long, terms array<int>, times array<int>"
    docs = kept(_numbered(docs, "doc_id").mapInArrow(_count_terms(numbers), schema), "document-terms")
    items = kept(_numbered(items, "item_id").mapInArrow(_count_terms(numbers), schema), "item-terms")
    plan = context.broadcast(_plan(docs, len(terms)))
    blocks, bundles = 1 + docs.count() // BLOCK_DOCS, 1 + items.count() // BUNDLE_ITEMS

    def part(of: int):
        return F.pmod(F.xxhash64("row"), F.lit(of)).cast("int")

    def every(of: int):
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    none = F.array().cast("array<long>")
    met = items.where("n > 0").select(
        part(bundles).alias("bundle"), every(blocks).alias("block"), F.col("row").alias("item_row"),
        F.col("id").alias("item_id"), "terms", "times", F.lit(True).alias("open"),
        none.alias("rows"), none.alias("ids"), none.alias("scores"),
    )
    docs = docs.where(F.size("terms") > 0).withColumn("block", part(blocks)).withColumn("bundle", every(bundles))
    for owner in range(OWNERS):
        postings = docs.mapInArrow(
            _owned(plan, owner), "bundle int, block int, row long, id long, terms array<int>, adds array<int>"
        )
        met = met.groupBy("bundle", "block").cogroup(postings.groupBy("bundle", "block"))
        met = met.applyInArrow(_add(plan, owner, k), _BUNDLE)
    return met.select("item_row", "item_id", F.inline(F.arrays_zip(F.col("ids").alias("doc_id"), F.col("scores").alias("score"))))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents for each row of ``items``.

    Terms are runs of letters and digits with A-Z lower-cased. Rare terms weigh
    more, and repeats within a document add less and less, more so in long ones.
    Documents without a common term are no result; equal scores go by ``doc_id``,
    null last.

    Null and empty texts hold no terms, and long texts are read whole. Rows that
    share an id are documents, or items, of their own. An empty table on either
    side gives an empty result, and other columns are ignored.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // pass_bytes
    found = None
    for number in range(passes):
        some = items if passes == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        new = _search(docs, some, k)
        found = new.withColumn("pass", F.lit(number)) if found is None else found.union(new.withColumn("pass", F.lit(number)))
    best = Window.partitionBy("pass", "item_row").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
