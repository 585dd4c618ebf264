"""Near duplicates: an n-gram Jaccard join by signature trees.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; linked documents form components.

1. Every document gets a sketch: the size of its set, a token bitmap (a bit per
   shingle, four to eight bits of room for each) and 13 minimum hashes. Equal sets
   are one class, and only one document of each goes on.
2. Documents that share a minimum hash meet in a group. A pair at similarity s
   misses all 13 groups with probability (1 - s)**13, below one in a billion at 0.8.
   Large groups are dealt over cells of two blocks each, so no task holds one whole.
3. Each group becomes a signature tree. A node holds the union and the common part
   of the bitmaps below it and the range of set sizes. A dual traversal drops node
   pairs whose largest possible overlap is too small, down to single documents.
4. A pair that both trees leave is a candidate. Where the bitmaps say that a pair is
   very likely similar, only a spanning forest of such pairs is kept, so a group of
   copies gives about one pair per document; of the others, those that would join
   two parts of the forest.
5. Every kept pair is compared exactly on the whole texts. Where a document is in
   many pairs of a group, the texts of the group are brought together once, and
   its documents are compared there; only links that join two parts come out.
   Should a likely pair fail, the documents around it are joined again with every
   candidate kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm.components import components
from feedscope.llm.shingles import shingle_sets
from feedscope.llm.tables import kept

HASHES = 13
BLOCK = 1024
LEAF = 32
FANOUT = 8
LIKELY = 0.83
#: Pairs of one document in a group from which on the group's texts are compared in
#: one place, and the number of shingles up to which one task takes them.
CROWDED, MOST_SHINGLES = 16, 1 << 23

_random = np.random.default_rng(13)
_XOR = _random.integers(0, 2**63, HASHES, dtype=np.uint64)
_FACTOR = _random.integers(0, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)

SKETCH = "doc_id long, n long, digest long, digest2 long, mins array<long>, bits binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, hashes = shingle_sets(batch.column("text"))
        n = np.diff(offsets)
        some, starts = n > 0, offsets[:-1][n > 0]
        mins = np.zeros((len(n), HASHES), np.int64)
        digests = np.zeros((2, len(n)), np.int64)
        if len(hashes):
            for k in range(HASHES):
                mins[some, k] = np.minimum.reduceat((hashes ^ _XOR[k]) * _FACTOR[k], starts).view(np.int64)
            digests[0, some] = np.add.reduceat(hashes, starts).view(np.int64)
            digests[1, some] = np.add.reduceat((hashes ^ (hashes >> np.uint64(29))) * _FACTOR[0], starts).view(np.int64)
        bits = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            room = max(64, 1 << (4 * (b - a) - 1).bit_length()) if b > a else 64
            marks = np.zeros(room, np.uint8)
            marks[(hashes[a:b] & np.uint64(room - 1)).view(np.int64)] = 1
            bits.append(np.packbits(marks, bitorder="little").tobytes())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * HASHES), pa.array(mins.reshape(-1)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n), pa.array(digests[0]), pa.array(digests[1]), lists, pa.array(bits, pa.binary())],
            ["doc_id", "n", "digest", "digest2", "mins", "bits"],
        )


class _Node:
    """Documents of a group (by place) with equal bitmap length."""

    def __init__(self, docs: np.ndarray, union: np.ndarray, common: np.ndarray, low: int, high: int, below: list):
        self.docs, self.union, self.common, self.low, self.high, self.below = docs, union, common, low, high, below


def _fold(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps of ``width`` words: a longer bitmap's halves are laid over each other."""
    while bits.shape[-1] > width:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


class _Group:
    """Documents that share a minimum hash."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, n: np.ndarray, mins: np.ndarray, bits: list[bytes], band: int, side: np.ndarray):
        self.ids, self.parts, self.n, self.mins, self.band, self.side = ids, parts, n, mins, band, side
        self.bits = [np.frombuffer(b, np.uint64) for b in bits]
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def trees(self) -> list[_Node]:
        """One tree per bitmap length; neighbours in a tree share further hashes."""
        widths = np.array([len(b) for b in self.bits])
        order = np.lexsort((self.n, self.mins[:, (self.band + 1) % HASHES], widths))
        roots = []
        for width in np.unique(widths):
            docs = order[widths[order] == width]
            nodes = []
            for a in range(0, len(docs), LEAF):
                own = docs[a:a + LEAF]
                table = np.stack([self.bits[i] for i in own])
                nodes.append(_Node(
                    own, np.bitwise_or.reduce(table), np.bitwise_and.reduce(table),
                    int(self.n[own].min()), int(self.n[own].max()), [table],
                ))
            while len(nodes) > 1:
                nodes = [self._parent(nodes[a:a + FANOUT]) for a in range(0, len(nodes), FANOUT)]
            roots += nodes
        return roots

    def _parent(self, nodes: list[_Node]) -> _Node:
        return _Node(
            None, np.bitwise_or.reduce([x.union for x in nodes]), np.bitwise_and.reduce([x.common for x in nodes]),
            min(x.low for x in nodes), max(x.high for x in nodes), nodes,
        )

    def join(self, x: _Node, y: _Node) -> None:
        """Visit a pair of nodes unless no documents below can link."""
        if 5 * x.high < 4 * y.low or 5 * y.high < 4 * x.low:
            return
        if x is not y:
            width = min(len(x.union), len(y.union))
            xu, yu, xc, yc = (_fold(b, width) for b in (x.union, y.union, x.common, y.common))
            # With unequal lengths, folding makes common bits of a node common still.
            most = min(
                x.high - int(np.bitwise_count(xc & ~yu).sum()), y.high - int(np.bitwise_count(yc & ~xu).sum())
            )
            if 9 * most < 4 * (x.low + y.low):
                return
        if x.docs is not None and y.docs is not None:
            self._compare(x, y)
        elif x is y:
            for i, a in enumerate(x.below):
                for b in x.below[i:]:
                    self.join(a, b)
        elif y.docs is None and (x.docs is not None or len(y.below) >= len(x.below)):
            for b in y.below:
                self.join(x, b)
        else:
            for a in x.below:
                self.join(a, y)

    def _compare(self, x: _Node, y: _Node) -> None:
        """Candidates among two leaves, with their estimated similarity."""
        width = min(len(x.union), len(y.union))
        a, b = _fold(x.below[0], width), _fold(y.below[0], width)
        na, nb = self.n[x.docs][:, None], self.n[y.docs][None]
        only_a = np.bitwise_count(a[:, None] & ~b[None]).sum(2, dtype=np.int64)
        only_b = np.bitwise_count(b[None] & ~a[:, None]).sum(2, dtype=np.int64)
        fits = 9 * np.minimum(na - only_a, nb - only_b) >= 4 * (na + nb)
        fits &= self.parts[x.docs][:, None] != self.parts[y.docs][None]
        if self.side[0] != self.side[-1] or (self.side != self.side[0]).any():
            fits &= self.side[x.docs][:, None] != self.side[y.docs][None]
        if x is y:
            fits &= np.tri(len(a), k=-1, dtype=bool)
        i, j = np.nonzero(fits)
        if len(i):
            free_a = 1 - np.bitwise_count(a).sum(1)[i] / (64 * width)
            free_b = 1 - np.bitwise_count(b).sum(1)[j] / (64 * width)
            na, nb = na[i, 0], nb[0, j]
            both = (na + nb - only_a[i, j] / np.maximum(free_b, 0.1) - only_b[i, j] / np.maximum(free_a, 0.1)) / 2
            self.found.append((x.docs[i], y.docs[j], both / (na + nb - both)))

    def pairs(self, likely: float) -> list[tuple[int, int, bool]]:
        """The candidates to check: (smaller id, larger id, whether it is likely)."""
        roots = self.trees()
        for k, x in enumerate(roots):
            for y in roots[k:]:
                self.join(x, y)
        if not self.found:
            return []
        a, b, similar = (np.concatenate(c) for c in zip(*self.found))
        # A pair that also shares an earlier hash has been dealt with there.
        met = (self.mins[a, :self.band] == self.mins[b, :self.band]).any(1)
        order = np.lexsort((~met, -similar))
        order = np.concatenate((order[met[order]], order[~met[order]]))
        parent = list(range(len(self.ids)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        out, rest = [], []
        for i, j, s, old in zip(a[order].tolist(), b[order].tolist(), similar[order].tolist(), met[order].tolist()):
            if s < likely:
                if not old:
                    rest.append((i, j))
                continue
            x, y = root(i), root(j)
            if x != y:
                parent[x] = y
                if not old:
                    out.append((i, j, True))
        out += [(i, j, False) for i, j in rest if root(i) != root(j)]
        return [(*sorted((int(self.ids[i]), int(self.ids[j]))), sure) for i, j, sure in out]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Slices of a sorted stream with equal (key, cell)."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        key, cell = table.column("key").to_numpy(), table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]) | (cell[1:] != cell[:-1])) + 1).tolist()]
        for a, b in zip(cuts, cuts[1:]):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest).combine_chunks()


def _crowd(pairs: list[tuple[int, int, bool]], shingles: int) -> list[tuple[int, int, bool]] | None:
    """Likely pairs, and every other document paired with itself, if the documents
    of ``pairs`` are to be compared in one place; else None."""
    times = Counter(chain.from_iterable((a, b) for a, b, _ in pairs))
    if shingles > MOST_SHINGLES or max(times.values(), default=0) <= CROWDED:
        return None
    sure = [pair for pair in pairs if pair[2]]
    return sure + [(doc, doc, False) for doc in times.keys() - set(chain.from_iterable((a, b) for a, b, _ in sure))]


def _candidates(reps: DataFrame, likely: float) -> DataFrame:
    """Pairs of documents worth an exact comparison; ``part`` tells documents
    that are known to be in one component. Pairs with a ``crowd`` stand for all
    pairs of the documents in it."""
    hashes = reps.select("doc_id", F.posexplode("mins").alias("band", "value")).select(
        "doc_id", "band", F.xxhash64("band", "value").alias("key")
    )
    shared = hashes.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    cells = (
        hashes.join(shared, "key")
        .withColumn("side", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("cell", F.least("side", "other") * F.col("blocks") + F.greatest("side", "other"))
        .select("doc_id", "band", "key", "cell", "side")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, int, bool, int | None]] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[], [], [], []]
            out.clear()
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["a", "b", "likely", "crowd"])

        for group in _groups(batches):
            if group.num_rows > 1:
                ids, parts, n, side = (group.column(c).to_numpy() for c in ("doc_id", "part", "n", "side"))
                mins = group.column("mins").combine_chunks().flatten().to_numpy().reshape(-1, HASHES)
                bits, band = group.column("bits").to_pylist(), group.column("band")[0].as_py()
                pairs = _Group(ids, parts, n, mins, bits, band, side).pairs(likely)
                crowd, name = _crowd(pairs, int(n.sum())), None
                if crowd is not None:
                    pairs, name = crowd, hash((group.column("key")[0].as_py(), group.column("cell")[0].as_py()))
                out += [(*pair, name) for pair in pairs]
            if len(out) > 50_000:
                yield flush()
        yield flush()

    rows = cells.join(reps, "doc_id").select("key", "cell", "side", "band", "doc_id", "part", "n", "mins", "bits")
    rows = rows.repartition("key", "cell").sortWithinPartitions("key", "cell", "doc_id")
    return kept(rows.mapInArrow(join, "a long, b long, likely boolean, crowd long"), "candidates")


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (oa, a), (ob, b) = (shingle_sets(batch.column(c)) for c in ("text_a", "text_b"))
        links = []
        for i in range(batch.num_rows):
            x, y = a[oa[i]:oa[i + 1]], b[ob[i]:ob[i + 1]]
            merged = np.concatenate((x, y))
            merged.sort()
            both = int((merged[1:] == merged[:-1]).sum())
            links.append(100 * both >= 80 * (len(merged) - both))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("a", "b", "likely")), pa.array(links, pa.bool_())], ["a", "b", "likely", "linked"]
        )


def _link_crowd(members: pa.Table, likely: pa.Table) -> pa.Table:
    """Compare all documents of a crowd exactly: the links that join two parts, and
    the likely pairs that end up in different parts."""
    ids = members.column("doc_id").to_numpy()
    offsets, hashes = shingle_sets(members.column("text").combine_chunks())
    n = np.diff(offsets)
    shingles = np.unique(hashes, return_inverse=True)[1]
    mark = np.zeros(len(hashes), bool)
    parts, out = np.arange(len(ids)), []
    for i in range(len(ids)):
        others = (parts != parts[i]) & (5 * n >= 4 * n[i]) & (5 * n[i] >= 4 * n)
        others[:i] = False
        if not others.any():
            continue
        own = shingles[offsets[i]:offsets[i + 1]]
        mark[own] = True
        both = np.concatenate(([0], np.cumsum(mark[shingles])))[offsets]
        both = both[1:] - both[:-1]
        mark[own] = False
        linked = np.flatnonzero(others & (100 * both >= 80 * (n + n[i] - both)))
        joined, first = np.unique(parts[linked], return_index=True)
        out += [(*sorted((int(ids[i]), int(ids[j]))), False, True) for j in linked[first]]
        parts[np.isin(parts, joined)] = parts[i]
    part = dict(zip(ids.tolist(), parts.tolist()))
    for a, b in zip(likely.column("a").to_pylist(), likely.column("b").to_pylist()):
        if part[a] != part[b]:
            out.append((a, b, True, False))
    columns = list(zip(*out)) or [[], [], [], []]
    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.bool_())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["a", "b", "likely", "linked"])


def _compare(candidates: DataFrame, texts: DataFrame, name: str, done: DataFrame | None = None) -> DataFrame:
    """Compare candidates (a, b) exactly on their whole texts, but for pairs in ``done``."""
    pairs = candidates.where("crowd IS NULL").groupBy("a", "b").agg(F.max("likely").alias("likely"))
    if done is not None:
        pairs = pairs.join(done.select("a", "b"), ["a", "b"], "left_anti")
    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    joined = joined.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    rows = joined.select("a", "b", "likely", "text_a", "text_b")
    checked = rows.mapInArrow(_verify, "a long, b long, likely boolean, linked boolean")
    crowds = candidates.where("crowd IS NOT NULL")
    members = crowds.select("crowd", F.explode(F.array("a", "b")).alias("doc_id")).distinct().join(texts, "doc_id")
    likely = crowds.where("likely").select(F.col("crowd").alias("within"), "a", "b")
    linked = members.groupBy("crowd").cogroup(likely.groupBy("within")).applyInArrow(
        _link_crowd, "a long, b long, likely boolean, linked boolean"
    )
    return kept(checked.union(linked), name)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents (doc_id, text) by shingle similarity.

    Returns a row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links, itself included. A document without
    words links with nothing, not even with another such document. Rows with a
    null id count as copies only: their component is that of an equal set. An
    empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    sketches = kept(texts.mapInArrow(_sketch, SKETCH), "sketches")
    full = sketches.where("n > 0")
    classes = full.groupBy("n", "digest", "digest2").agg(F.min("doc_id").alias("rep"))
    classes = kept(classes, "classes")
    reps = full.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    reps = reps.select("doc_id", "n", "mins", "bits")
    checked = _compare(_candidates(reps.withColumn("part", F.col("doc_id")), LIKELY), texts, "pairs")
    links = checked.where("linked").select(F.col("a").alias("u"), F.col("b").alias("v"))
    roots = components(links)
    failed = checked.where("likely AND NOT linked")
    if not failed.isEmpty():
        # Documents of all parts that a failed pair was to join, each with its part.
        parts = reps.join(roots, F.col("doc_id") == F.col("node"), "left").select(
            reps["*"], F.coalesce("root", "doc_id").alias("part")
        )
        parts = kept(parts, "parts")
        ends = failed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        touched = parts.join(ends, "doc_id").select("part").distinct()
        pairs = _candidates(parts.join(touched, "part", "left_semi"), 2.0)
        more = _compare(pairs, texts, "pairs", done=checked).where("linked").select(F.col("a").alias("u"), F.col("b").alias("v"))
        roots = components(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).union(more))
    roots = classes.join(roots, F.col("rep") == F.col("node"), "left").select(
        "n", "digest", "digest2", F.coalesce("root", "rep").alias("component_id")
    )
    return sketches.select("doc_id", "n", "digest", "digest2").join(roots, ["n", "digest", "digest2"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
