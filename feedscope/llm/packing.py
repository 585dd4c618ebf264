"""Best-fit packing by a grouping genetic algorithm on distributed islands.

Documents become pieces of at most ``capacity`` ids, and pieces are packed into
sequences. A solution is a set of bins. Crossover puts whole well-filled bins
of one parent into another and drops the bins that now hold a piece twice, with a
few badly filled ones. The pieces set free take the place of smaller ones where they
fill a bin better, and best fit places the rest.

Pieces are dealt into chunks, and each chunk gets several islands, each a population
of its own that evolves in a Spark task of its own. After every few generations, the
populations are written to a table, and the best solution of each island moves on to the
next one. A chunk is done when an island's best cannot be improved (it has as many bins
as the total length over the capacity, rounded up) or after ``EPOCHS`` such steps.

Bins with much room left at the end of a chunk are dissolved, and their pieces,
a few per chunk, are packed together in a second round.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.llm.tables import kept
from feedscope.llm.tokens import END, encoder

CHUNK_BITS = 13
CHUNK = 1 << CHUNK_BITS
ISLANDS, POPULATION, GENERATIONS, EPOCHS = 2, 6, 20, 3

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: A population, best solution first; a solution is the bin of each piece.
POPULATIONS = (
    "chunk long, island int, sizes array<long>, population array<array<int>>, bins int, filling long, optimal boolean"
)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Ids of each document (doc_id, text) and an end id, cut after every ``capacity`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, ids = encoder(tokenizer).encode(batch.column("text"))
            sizes = np.diff(offsets) + 1
            parts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(capacity, sizes[doc] - start)
            raw, end = memoryview(ids.tobytes()), np.array([END], "<u4").tobytes()
            sums = []
            for first, size, limit in zip((offsets[doc] + start).tolist(), length.tolist(), offsets[doc + 1].tolist()):
                inside = min(first + size, limit)
                sums.append(zlib.crc32(end if inside < first + size else b"", zlib.crc32(raw[4 * first:4 * inside])))
            columns = [batch.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, length, sums]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


Bins = list[list[int]]


def best_fit(bins: Bins, items: list[int], sizes: list[int], capacity: int) -> Bins:
    """Put each item into the bin that it fills best, or into a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0
    for number, content in enumerate(bins):
        room = capacity - sum([sizes[i] for i in content])
        by_room[room].append(number)
        open_rooms |= 1 << room
    for item in items:
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(number)
        open_rooms |= 1 << room - size
    return bins


class Island:
    """A population of packings of one list of piece lengths."""

    def __init__(self, sizes: list[int], capacity: int, seed: str, solutions: list[list[int]] | None = None):
        self.sizes, self.capacity, self.random = sizes, capacity, random.Random(seed)
        self.bound = -(-sum(sizes) // capacity)
        if solutions:
            found = [self._bins(s) for s in solutions]
        else:
            found = [self._start(k and capacity // 8) for k in range(POPULATION)]
        self.population = sorted(((self.fitness(b), b) for b in found), key=itemgetter(0), reverse=True)

    def _bins(self, solution: list[int]) -> Bins:
        bins: Bins = [[] for _ in range(max(solution) + 1)]
        for item, number in enumerate(solution):
            bins[number].append(item)
        return bins

    def _start(self, spread: int) -> Bins:
        """Best fit of the pieces in falling order, give or take ``spread``."""
        keys = [self.random.randint(0, spread) - size for size in self.sizes]
        return best_fit([], sorted(range(len(keys)), key=keys.__getitem__), self.sizes, self.capacity)

    def filled(self, content: list[int]) -> int:
        return sum([self.sizes[i] for i in content])

    def fitness(self, bins: Bins) -> tuple[int, int]:
        """Fewer bins first, then unequal filling, which leaves room in one place."""
        return -len(bins), sum([self.filled(b) ** 2 for b in bins])

    def cross(self, giver: Bins, taker: Bins) -> Bins:
        full = sorted(giver, key=self.filled, reverse=True)[:max(1, len(giver) * 3 // 4)]
        given = [list(b) for b in full if self.random.random() < 0.6]
        held = {i for b in given for i in b}
        child, free = given, []
        for content in taker:
            if held.isdisjoint(content):
                child.append(list(content))
            else:
                free += [i for i in content if i not in held]
        for content in sorted(child, key=self.filled)[:self.random.randint(0, 3)]:
            child.remove(content)
            free += content
        free = self._exchange(child, free)
        return best_fit(child, free, self.sizes, self.capacity)

    def _exchange(self, bins: Bins, free: list[int]) -> list[int]:
        """Let free pieces take the place of smaller ones where that fills a bin better.
        Returns the pieces that are free then, in falling order."""
        waiting = sorted((self.sizes[i], i) for i in free)
        for content in bins:
            room = self.capacity - self.filled(content)
            for place, item in enumerate(content):
                if not room:
                    break
                size = self.sizes[item]
                at = bisect_left(waiting, (size + room + 1,)) - 1
                if at >= 0 and waiting[at][0] > size:
                    larger, content[place] = waiting.pop(at)
                    insort(waiting, (size, item))
                    room -= larger - size
        return [i for _, i in reversed(waiting)]

    def evolve(self, generations: int) -> None:
        """A child joins the population, and the least fit leaves it. Children as fit as
        a member are dropped, which keeps the population varied."""
        for _ in range(generations):
            (_, giver), (_, taker) = self.random.sample(self.population, 2)
            child = self.cross(giver, taker)
            worth = self.fitness(child)
            if worth not in [fitness for fitness, _ in self.population]:
                self.population = sorted([*self.population, (worth, child)], key=itemgetter(0), reverse=True)[:POPULATION]
            if self.optimal:
                break

    @property
    def optimal(self) -> bool:
        return -self.population[0][0][0] <= self.bound

    def solutions(self) -> list[list[int]]:
        found = []
        for _, bins in self.population:
            solution = [0] * len(self.sizes)
            for number, content in enumerate(bins):
                for i in content:
                    solution[i] = number
            found.append(solution)
        return found


def _evolved(populations: DataFrame, capacity: int, epoch: int) -> DataFrame:
    """Every island some generations on, each in a group of its own."""

    def evolve(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        island = Island(row["sizes"], capacity, f"{row['chunk']} {row['island']} {epoch}", row["population"])
        island.evolve(GENERATIONS)
        count, filling = island.population[0][0]
        row |= {"population": island.solutions(), "bins": -count, "filling": filling, "optimal": island.optimal}
        return pa.Table.from_pylist([row], schema=_POPULATIONS)

    # A given number of tasks: these rows are few and small, but each takes long.
    tasks = int(populations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return populations.repartition(tasks, "chunk", "island").groupBy("chunk", "island").applyInArrow(evolve, POPULATIONS)


_POPULATIONS = pa.schema([
    ("chunk", pa.int64()), ("island", pa.int32()), ("sizes", pa.list_(pa.int64())),
    ("population", pa.list_(pa.list_(pa.int32()))), ("bins", pa.int32()), ("filling", pa.int64()), ("optimal", pa.bool_()),
])


def best_packings(chunks: DataFrame, capacity: int) -> DataFrame:
    """The fittest packing of each chunk (chunk, sizes): chunk and solution, the bin of each piece."""
    islands = F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island")
    now = chunks.select("chunk", islands, "sizes", F.lit(None).cast("array<array<int>>").alias("population"))
    found = []
    for epoch in range(EPOCHS):
        now = kept(_evolved(now, capacity, epoch), "islands")
        found.append(now.select("chunk", "bins", "filling", F.get("population", F.lit(0)).alias("solution")))
        going = now.groupBy("chunk").agg(F.bool_or("optimal").alias("done")).where("NOT done")
        if going.isEmpty():
            break
        elites = now.select("chunk", ((F.col("island") + 1) % ISLANDS).alias("island"), F.get("population", F.lit(0)).alias("elite"))
        now = now.join(going, "chunk", "left_semi").join(elites, ["chunk", "island"]).select(
            "chunk", "island", "sizes", F.concat(F.slice("population", 1, POPULATION - 1), F.array("elite")).alias("population")
        )
    fittest = F.max_by("solution", F.struct(-F.col("bins"), "filling"))
    return reduce(DataFrame.unionByName, found).groupBy("chunk").agg(fittest.alias("solution"))


def _packed(pieces: DataFrame, capacity: int, last: bool) -> DataFrame:
    """One round: piece (the whole row), sequence_id and offset; unless it is the last round,
    both are null for pieces in bins with much room."""
    number = F.monotonically_increasing_id()
    rows = kept(pieces.select(F.struct("*").alias("piece"), F.col("length").cast("long").alias("length"), number.alias("number")), "chunks")
    chunk, place = F.shiftright("number", CHUNK_BITS), F.col("number").bitwiseAND(CHUNK - 1).cast("int")
    rows = rows.select("piece", "length", chunk.alias("chunk"), place.alias("place"))
    sizes = F.array_sort(F.collect_list(F.struct("place", "length"))).getField("length")
    best = best_packings(rows.groupBy("chunk").agg(sizes.alias("sizes")), capacity)
    bins = best.select("chunk", F.posexplode("solution").alias("place", "bin"))
    content = Window.partitionBy("chunk", "bin")
    before = content.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(bins, ["chunk", "place"]).select(
        "piece", "chunk", "bin", F.sum("length").over(content).alias("filled"),
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
    stays = F.lit(last) | (64 * (capacity - F.col("filled")) < capacity)
    sequence = 2 * (F.shiftleft("chunk", CHUNK_BITS) + F.col("bin")) + int(last)
    return kept(rows.select(
        "piece", F.when(stays, sequence).alias("sequence_id"), F.when(stays, F.col("offset")).alias("offset")
    ), "packed")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows with a ``length`` from 1 to ``capacity`` into sequences.

    Keeps all columns and adds sequence_id (any numbers) and offset (the
    piece's place in its sequence, without gaps). Rows may repeat.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = F.xxhash64(*names)
    first = _packed(pieces.select(*names).repartition(order).sortWithinPartitions(order, *names), capacity, False)
    left = first.where("sequence_id IS NULL").select("piece.*")
    tasks = -(-left.count() // CHUNK) or 1
    second = _packed(left.repartition(tasks, order).sortWithinPartitions(order, *names), capacity, True)
    return first.where("sequence_id IS NOT NULL").unionByName(second).select("piece.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack documents (doc_id, text).

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A null or empty text is one piece holding the end
    id; ids and rows may repeat; an empty table gives no rows.
    """
    return pack(kept(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)
