"""Token ids of a corpus in compressed files, in order of document id.

The files are Parquet tables of segments. A segment holds whole documents: their
ids and lengths, and the token ids themselves: the model of the range coder, then coded
blocks, each with a checksum of its bytes. A segment can be read without any
other, so reading and writing need no shuffle beyond the sort by document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.llm.range_coder import decode_blocks, encode_blocks
from feedscope.llm.tokens import END, encoder

#: Token ids of a segment; a longer document makes a longer segment.
SEGMENT = 1 << 23

SEGMENTS = (
    "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, "
    "checksums array<long>, blocks array<binary>"
)


def _segment(part: int, number: int, docs: list, lengths: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    blocks = encode_blocks(ids)
    row = {
        "part": part, "segment": number, "n_ids": len(ids), "doc_ids": docs, "lengths": lengths.tolist(),
        "checksums": [zlib.crc32(b) for b in blocks], "blocks": blocks,
    }
    kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))


def write_tokens(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode docs (doc_id, text) and write them to ``path`` in order of doc_id.

    Every document ends with id 0, so a null or empty text has one token. Null
    ids come first, rows repeating an id follow one another.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def flush() -> pa.RecordBatch:
            names, lengths, ids = zip(*held)
            return _segment(part, number, sum(names, []), np.concatenate(lengths), np.concatenate(ids))

        for batch in batches:
            offsets, ids = encoder(tokenizer).encode(batch.column("text"))
            ends = offsets[1:] + np.arange(1, len(offsets))
            ids = np.insert(ids, offsets[1:], END)
            first, names = 0, batch.column("doc_id").to_pylist()
            while first < len(names):
                space = SEGMENT - sum(len(h[2]) for h in held)
                done = ends[first - 1] if first else 0
                last = int(np.searchsorted(ends, done + space, "right"))
                if last <= first and not held:
                    last = first + 1
                if last > first:
                    held.append((names[first:last], np.diff(ends[first:last], prepend=done), ids[done:ends[last - 1]]))
                    first = last
                if first < len(names):
                    yield flush()
                    number, held = number + 1, []
        if held:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SEGMENTS).write.parquet(path)


def read_ids(row: dict) -> np.ndarray:
    """The token ids of one segment; fails where a block is damaged."""
    for block, checksum in zip(row["blocks"], row["checksums"]):
        if zlib.crc32(block) != checksum:
            raise ValueError(f"damaged block in part {row['part']}, segment {row['segment']}")
    return decode_blocks(row["blocks"], row["n_ids"])


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: doc_id, start (ids of all documents before
    it), n_tokens and the crc32 of its ids as little-endian 32-bit integers."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                raw = memoryview(read_ids(row).tobytes())
                ends = np.cumsum(row["lengths"])
                begin = ends - row["lengths"]
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(begin.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": [row["part"]] * len(sums), "segment": [row["segment"]] * len(sums),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "at": begin, "n_tokens": row["lengths"],
                    "ids_crc32": sums,
                }, schema=_READ)

    found = segments.mapInArrow(summary, "part int, segment int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(starts.select("part", "segment", (F.col("before") + F.col("inside")).alias("base")), ["part", "segment"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


_READ = pa.schema(
    [("part", pa.int32()), ("segment", pa.int32()), *[(c, pa.int64()) for c in ("doc_id", "at", "n_tokens", "ids_crc32")]]
)
