"""Exact duplicates by a cuckoo-filter index of text digests.

The index keeps short fingerprints in buckets of four, each digest having two
possible buckets, next to the stored keys. A lookup that finds no fingerprint
is a certain miss; a hit is verified against the full digest stored for that
slot. When an insertion finds no free place, the table doubles and is filled
again from the stored keys. Deleting a digest frees its place.

Each task first runs an index over its own rows and sends one row per distinct
text, so a text with a third of all copies costs one row per task; when the
index of a task is full, it hands on its oldest entries and deletes them. The
shuffled rows then meet in one index per partition of the digests.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """Digests (16 bytes or more) with the largest id and the number of their rows."""

    def __init__(self, buckets: int = 1024):
        self.entries: dict[int, list] = {}
        self._next = 0
        self._build(buckets)

    def __len__(self) -> int:
        return len(self.entries)

    def _build(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = array("H", bytes(2 * SLOTS * buckets))
        self._refs = array("q", bytes(8 * SLOTS * buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._prints[slot] == mark and self.entries[self._refs[slot]][0] == digest:
                    return slot
        return -1

    def _place(self, digest: bytes, ref: int) -> bool:
        mark, first, second = self._places(digest)
        bucket = first
        for turn in range(MAX_KICKS):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self._prints[slot]:
                    self._prints[slot], self._refs[slot] = mark, ref
                    return True
            if turn == 0:
                bucket = second
                continue
            slot = bucket * SLOTS + turn % SLOTS
            mark, self._prints[slot] = self._prints[slot], mark
            ref, self._refs[slot] = self._refs[slot], ref
            bucket = self._other(bucket, mark)
        return False

    def add(self, digest: bytes, doc_id: int | None, rows: int = 1) -> None:
        """Count rows of a digest and keep its largest id (null below all)."""
        slot = self._slot(digest)
        if slot >= 0:
            entry = self.entries[self._refs[slot]]
            if entry[1] is None or doc_id is not None and doc_id > entry[1]:
                entry[1] = doc_id
            entry[2] += rows
            return
        ref, self._next = self._next, self._next + 1
        self.entries[ref] = [digest, doc_id, rows]
        buckets = self._mask + 1
        placed = self._place(digest, ref)
        while not placed:
            buckets *= 2
            self._build(buckets)
            placed = all(self._place(entry[0], key) for key, entry in self.entries.items())

    def get(self, digest: bytes) -> tuple[int | None, int] | None:
        slot = self._slot(digest)
        return None if slot < 0 else tuple(self.entries[self._refs[slot]][1:])

    def remove(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        del self.entries[self._refs[slot]]
        self._prints[slot] = 0
        return True


GROUPS = "digest binary, keep_id long, group_size long"
_GROUPS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        # bytes.lower() changes A-Z only.
        found = [hashlib.sha256((t or b"").lower()).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "digest"])


def _index(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[pa.RecordBatch]:
    index = CuckooIndex()

    def out(count: int) -> pa.RecordBatch:
        rows = [entry for entry, _ in zip(index.entries.values(), range(count))]
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), _GROUPS)], schema=_GROUPS)

    for batch in batches:
        for digest, doc_id, rows in zip(*(c.to_pylist() for c in batch.columns)):
            index.add(digest, doc_id, rows)
        while most and len(index) > most:
            oldest = out(most // 2)
            yield oldest
            for digest in oldest.column(0).to_pylist():
                index.remove(digest)
    while len(index):
        rest = out(20_000)
        yield rest
        for digest in rest.column(0).to_pylist():
            index.remove(digest)


def exact_duplicates(docs: DataFrame, task_entries: int = 200_000) -> DataFrame:
    """Group equal texts of ``docs`` (doc_id, text); A-Z and a-z are equal.

    Returns a row per input row: doc_id, keep_id (the largest id of the group,
    which stays), group_size, kept and text_sha256 (of the lower-cased text).
    A null text equals an empty one; a null id never stays while another of its
    group has one; rows repeating an id share its fate.
    """
    digests = kept(docs.select("doc_id", "text").mapInArrow(_digests, "doc_id long, digest binary"), "digests")
    rows = digests.select("digest", "doc_id", F.lit(1).cast("long").alias("rows"))
    partial = rows.mapInArrow(lambda batches: _index(batches, task_entries), GROUPS)
    groups = partial.repartition("digest").mapInArrow(lambda batches: _index(batches, None), GROUPS)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
