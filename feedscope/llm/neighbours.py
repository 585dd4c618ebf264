"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random Gaussian direction and numbers the
slot it falls into; a few functions together name a bucket, and several tables
with functions of their own hold every vector once each. Gaussian projections
are 2-stable: a neighbour's projection is normally distributed around the query's, with
a spread that follows the distance. So for every query, each bucket's chance to
hold a neighbour is known, and buckets are visited in falling order of it until
the expected share of neighbours is reached. The candidates of all tables are
merged and ranked by the exact inner product in double precision.

Inner products become distances by one more coordinate that brings all vectors to
the same length; queries have zero there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.llm.tables import kept

TABLES = 2
SLOTS = 4
BUCKET_ROWS = 400
#: Vectors, at most, that the expected distance of a neighbour is taken from.
SAMPLE = 2000
BLOCK = 4096
FOUND = "query_id long, ids array<long>, scores array<double>"


class Hashing:
    """The functions of all tables and what they say about a query's neighbours."""

    def __init__(self, sample: np.ndarray, rows: int, length: float, k: int, share: float, seed: int):
        functions = max(1, min(8, round(math.log(max(rows, 1) / BUCKET_ROWS, SLOTS))))
        random = np.random.default_rng(seed)
        self.length, self.share = length, share
        self.directions = random.normal(size=(TABLES, functions, sample.shape[1] + 1))
        placed = self.project(sample)
        # Slots hold equal shares of the sample, shifted at random.
        at = (np.arange(1, SLOTS) + random.uniform(-0.2, 0.2, (TABLES * functions, 1))) / SLOTS
        flat = placed.reshape(len(sample), -1)
        self.edges = np.stack([np.quantile(flat[:, i], at[i]) for i in range(flat.shape[1])]).reshape(TABLES, functions, -1)
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        near = np.sort(unit[:200] @ sample.T, axis=1)[:, :-1] / length
        self.cosine = float(np.clip(np.median(near[:, -min(k, near.shape[1]):]) if near.size else 0, 0, 0.99))

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """(vector, table, function) projections; a query is brought to full length."""
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        if query:
            full = np.hstack((vectors * (self.length / norms), np.zeros_like(norms)))
        else:
            full = np.hstack((vectors, np.sqrt(np.maximum(self.length**2 - norms**2, 0))))
        return np.einsum("nd,tfd->ntf", full, self.directions)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        slots = (self.project(vectors)[..., None] >= self.edges).sum(3)
        return slots @ SLOTS ** np.arange(slots.shape[2])

    def visits(self, queries: np.ndarray, table: int, counts: np.ndarray, least: int) -> np.ndarray:
        """Which buckets each query visits: the likeliest ones, until they hold the
        wanted share of neighbours and at least ``least`` vectors."""
        centre = self.project(queries, True)[:, table] * self.cosine
        size = np.linalg.norm(self.directions[table, :, :-1], axis=1) / math.sqrt(self.directions.shape[2] - 1)
        spread = self.length * size * math.sqrt(1 - self.cosine**2)
        score = (self.edges[table][None] - centre[..., None]) / spread[None, :, None]
        below = 1 / (1 + np.exp(-1.702 * np.clip(score, -20, 20)))  # close to the normal distribution
        chance = np.diff(below, axis=2, prepend=0, append=1)
        numbers = np.arange(len(counts))
        success = np.ones((len(queries), len(counts)))
        for f in range(chance.shape[1]):
            success *= chance[:, f][:, numbers // SLOTS**f % SLOTS]
        order = np.argsort(-success, axis=1, kind="stable")
        held = np.cumsum(np.take_along_axis(success, order, 1), axis=1)
        rows = np.cumsum(counts[order], axis=1)
        wanted = np.ones_like(held, dtype=bool)
        wanted[:, 1:] = (held[:, :-1] < self.share) | (rows[:, :-1] < least)
        visited = np.zeros_like(wanted)
        np.put_along_axis(visited, order, wanted, 1)
        return visited & (counts > 0)


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all zero."""
    good = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _top(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of each query: larger score first, then smaller id."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])
    query, ids, scores = query[new], ids[new], scores[new]
    start = np.searchsorted(query, query)
    best = np.arange(len(query)) - start < k
    return query[best], ids[best], scores[best]


def _rows(query_ids: np.ndarray, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
    """One row per query with the lists of its ids and scores."""
    bounds = pa.array(np.searchsorted(query, np.arange(len(query_ids) + 1)).astype(np.int32))
    return pa.table({
        "query_id": query_ids,
        "ids": pa.ListArray.from_arrays(bounds, pa.array(ids)),
        "scores": pa.ListArray.from_arrays(bounds, pa.array(scores)),
    })


def nearest(vectors: DataFrame, queries: Column, k: int = 20, share: float = 0.85, seed: int = 5) -> DataFrame:
    """The k nearest rows, by inner product, of every row for which ``queries`` holds.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id, and a query is no neighbour of itself.
    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components take no part. Rows that repeat an id are candidates of
    their own, an empty table gives an empty result, and other columns are
    ignored. ``share`` is the part of the neighbours
    expected in the buckets visited per table.
    """
    spark = vectors.sparkSession
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(usable(F.col("v")))
    lengths = clean.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("square")
    )
    most = lengths.orderBy(F.desc("rows"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = clean.where(F.size("v") == most["size"])
    sample = np.array([r["v"] for r in clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()])
    hashing = Hashing(sample, most["rows"], math.sqrt(most["square"]), k, share, seed)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = hashing.buckets(_matrix(batch.column("v"))).astype(np.int32)
                for table in range(TABLES):
                    yield pa.RecordBatch.from_arrays(
                        [np.full(len(found), table, np.int32), pa.array(found[:, table]), *batch.columns],
                        ["table", "bucket", "vec_id", "v"],
                    )

    index = kept(clean.mapInArrow(place, "table int, bucket int, vec_id long, v array<double>"), "vector-index")
    counts = np.zeros((TABLES, SLOTS ** hashing.directions.shape[1]), np.int64)
    for row in index.groupBy("table", "bucket").count().collect():  # at most TABLES * SLOTS**8 rows
        counts[row["table"], row["bucket"]] = row["count"]
    blocks = -(-counts // BLOCK)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                for table in range(TABLES):
                    query, bucket = np.nonzero(hashing.visits(_matrix(batch.column("v")), table, counts[table], 4 * k))
                    times = blocks[table][bucket]
                    query, bucket = np.repeat(query, times), np.repeat(bucket, times)
                    block = np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
                    rows = batch.take(pa.array(query))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(query), table, np.int32)), pa.array(bucket.astype(np.int32)),
                         pa.array(block.astype(np.int32)), *rows.columns],
                        ["table", "bucket", "block", "query_id", "q"],
                    )

    probes = clean.where(queries).mapInArrow(
        probe, "table int, bucket int, block int, query_id long, q array<double>"
    )
    # Crowded buckets with the number of their blocks: a part of the rows in `counts`.
    crowded = [(int(t), int(b), int(blocks[t, b])) for t, b in zip(*np.nonzero(blocks > 1))]
    crowded = F.broadcast(spark.createDataFrame(crowded, "table int, bucket int, parts int"))
    block = F.pmod(F.xxhash64("vec_id"), F.coalesce("parts", F.lit(1))).cast("int")
    index = index.join(crowded, ["table", "bucket"], "left").withColumn("block", block).drop("parts")

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return _rows(np.zeros(0, np.int64), *(np.zeros(0, t) for t in (np.int64, np.int64, np.float64)))
        ids, query_ids = rows.column("vec_id").to_numpy(), asked.column("query_id").to_numpy()
        x, q = _matrix(rows.column("v")), _matrix(asked.column("q"))
        parts = []
        for at in range(0, len(q), 512):
            scores = q[at:at + 512] @ x.T
            scores[query_ids[at:at + 512, None] == ids] = -np.inf
            edge = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
            # Sums in another order differ in the last digits, so near ties stay in.
            query, row = np.nonzero((scores >= edge - 1e-9 * abs(edge)) & (scores > -np.inf))
            exact = (q[at + query] * x[row]).sum(1)
            parts.append(_top(query + at, ids[row], exact, k))
        return _rows(query_ids, *(np.concatenate(c) for c in zip(*parts)))

    def merge(asked: pa.Table) -> pa.Table:
        ids, scores = (np.concatenate(asked.column(c).to_numpy()) for c in ("ids", "scores"))
        return _rows(asked.column("query_id").to_numpy()[:1], *_top(np.zeros(len(ids), np.int64), ids, scores, k))

    keys = ("table", "bucket", "block")
    found = index.groupBy(*keys).cogroup(probes.groupBy(*keys)).applyInArrow(compare, FOUND)
    best = found.groupBy("query_id").applyInArrow(merge, FOUND)
    return best.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.ids").alias("vec_id"), F.col("hit.scores").alias("score")
    )
