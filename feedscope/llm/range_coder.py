"""A context-mixing range coder for token ids, many blocks side by side.

Two contexts predict the next id: order 2 (the two ids before it) and order 1 (one
id) each name the id that most often follows. Order 0 gives every id its frequency
among those that neither context names. The three are mixed by confidence: for every
pair of success rates of the two contexts, the mix holds how often order 2, order 1 and
neither are right. The mix drives a range coder.

All these counts are taken from the ids to be coded, and stored ahead of their blocks.
With them, each block can be decoded on its own. Decoding is sequential within
a block, so all blocks advance together: every numpy operation handles one id of each.
All arithmetic is on integers, and decoding gives the same ids on any machine.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
ID_BITS = 18
LIMIT = 1 << ID_BITS
#: Success rates of a context are told apart in 2**LEVEL_BITS steps.
LEVEL_BITS = 3
LEVELS = 1 << LEVEL_BITS
MIX_BITS = 12
#: A range below this is widened by the next 16 bits.
NARROW = np.uint64(1 << 44)
WORD = np.uint64(16)
_LEVEL, _LEVEL_BITS = np.uint32(LEVELS - 1), np.uint32(LEVEL_BITS)
FLUSH, _BELOW = np.uint64(32), np.uint64(2**32 - 1)
_ONE, _TWO = np.uint32(1), np.uint32(2)
#: Entries of the mix for ids that neither context names.
_NEITHER = np.arange(6 * LEVELS * LEVELS) % 3 == 2


def _slots(one: np.ndarray, two: np.ndarray | int, bits: int) -> np.ndarray:
    """Place of a context in a table of 2**bits entries."""
    return (one * np.uint32(2654435761) + two * np.uint32(2246822519)) >> np.uint32(32 - bits)


def _followers(slots: np.ndarray, ids: np.ndarray, bits: int) -> np.ndarray:
    """For each slot, the id that most often follows and the level of its success rate."""
    pairs = slots.astype(np.int64) << ID_BITS
    pairs |= ids
    pairs.sort()
    first = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    times = np.diff(first, append=len(pairs))
    pairs = pairs[first]
    slot = pairs >> ID_BITS
    begin = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
    best = np.maximum.reduceat(times << ID_BITS | pairs & (LIMIT - 1), begin)
    level = (best >> ID_BITS << LEVEL_BITS) // (np.add.reduceat(times, begin) + 1)
    table = np.zeros(1 << bits, np.uint32)
    table[slot[begin]] = (best & (LIMIT - 1)) << LEVEL_BITS | level
    return table


def _shares(counts: np.ndarray, total: int) -> np.ndarray:
    """Whole shares of total along the last axis, near the counts and at least 1 each."""
    kinds = counts.shape[-1]
    shares = 1 + counts * (total - kinds) // np.maximum(counts.sum(-1, keepdims=True), 1)
    top = counts.argmax(-1)[..., None]
    rest = total - shares.sum(-1, keepdims=True)
    np.put_along_axis(shares, top, np.take_along_axis(shares, top, -1) + rest, -1)
    return shares


class _Model:
    """Predictions of the three orders and their mix.

    A row of the mix has three entries: order 2 is right, order 1 is right, neither is. ``start`` and ``size`` hold
    their places in the range. The last is shared out among the ids of order 0, by ``starts`` and ``sizes``.
    """

    def __init__(self, two: np.ndarray, one: np.ndarray, mix: np.ndarray, ids: np.ndarray, counts: np.ndarray):
        self.stored = two, one, mix, ids, counts
        self.two, self.one, self.ids = two, one, ids
        id_bits = max(12, len(ids).bit_length() + 2)
        self.total_bits = np.uint64(MIX_BITS + id_bits)
        shares = _shares(mix.astype(np.int64).reshape(-1, 3), 1 << MIX_BITS)
        self.start = (np.cumsum(shares, 1) - shares << id_bits).astype(np.uint64).reshape(-1)
        shares[:, :2] <<= id_bits
        self.size = shares.astype(np.uint64).reshape(-1)
        sizes = _shares(counts.astype(np.int64), 1 << id_bits) if len(ids) else counts.astype(np.int64)
        self.number = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        self.starts, self.sizes = (np.cumsum(sizes) - sizes).astype(np.uint64), sizes.astype(np.uint64)

    def to_bytes(self) -> bytes:
        head = np.array([len(a) for a in self.stored], np.uint32)
        return zlib.compress(b"".join(a.astype("<u4").tobytes() for a in (head, *self.stored)), 1)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Model:
        values = np.frombuffer(zlib.decompress(data), "<u4").astype(np.uint32)
        return cls(*np.split(values[5:], np.cumsum(values[:4])))


def _guess(by_two: np.ndarray, by_one: np.ndarray, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids named by order 2 and order 1, and where the mix for both begins."""
    bits = len(by_two).bit_length() - 1
    a, b = by_two.take(_slots(one, two, bits)), by_one.take(_slots(one, 0, bits))
    row = (a & _LEVEL) << _LEVEL_BITS | b & _LEVEL
    a, b = a >> _LEVEL_BITS, b >> _LEVEL_BITS
    return a, b, (row + (a == b) * np.uint32(LEVELS * LEVELS)) * np.uint32(3)


def _learn(table: np.ndarray) -> tuple[_Model, np.ndarray]:
    """The model of ids (after two rows of zeros, a column per block), and the entry of the mix that each id takes."""
    two, one, ids = (table[k:len(table) - 2 + k].reshape(-1) for k in range(3))
    bits = min(max((len(ids) // 64).bit_length(), 4), 16)
    tables = _followers(_slots(one, two, bits), ids, bits), _followers(_slots(one, 0, bits), ids, bits)
    entry = np.empty(table[2:].shape, np.uint16)
    for t, row in enumerate(entry):
        a, b, begin = _guess(*tables, table[t + 1], table[t])
        missed = a != table[t + 2]
        row[:] = begin + missed + (missed & (b != table[t + 2]))
    mix = np.bincount(entry.reshape(-1), minlength=6 * LEVELS * LEVELS)
    counts = np.bincount(ids[_NEITHER.take(entry.reshape(-1))])
    known = np.flatnonzero(counts)
    return _Model(*tables, *(a.astype(np.uint32) for a in (mix, known, counts[known]))), entry


def _shape(total: int) -> tuple[int, int]:
    """Number of blocks and ids in each; the last block is filled up with id 0."""
    count = -(-total // BLOCK)
    return count, -(-total // count)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code ids (below ``LIMIT``, or an error is raised): first their model, then blocks of at most ``BLOCK`` ids."""
    if not len(ids):
        return []
    if int(ids.max()) >= LIMIT:
        raise ValueError(f"ids must be below {LIMIT}")
    count, steps = _shape(len(ids))
    table = np.zeros((steps + 2, count), np.uint32)
    table[2:] = np.pad(ids, (0, count * steps - len(ids))).reshape(count, steps).T
    model, entry = _learn(table)
    number = np.zeros(LIMIT, np.int32)
    number[model.ids] = np.arange(len(model.ids))

    # Words are added up as they come; what exceeds 16 bits is carried to the word before at the end.
    words = np.zeros((count, 2 * steps + 2), np.uint32)
    begin = np.arange(count) * words.shape[1]
    flat, at = words.reshape(-1), begin.copy()
    low, span = np.zeros(count, np.uint64), np.full(count, 1 << 48, np.uint64)
    for now, row in zip(table[2:], entry):
        start, size = model.start.take(row), model.size.take(row)
        rest = np.flatnonzero(_NEITHER.take(row))
        if len(rest):
            which, share = number.take(now.take(rest)), size.take(rest)
            start[rest] += model.starts.take(which) * share
            size[rest] = model.sizes.take(which) * share
        span >>= model.total_bits
        low += span * start
        span *= size
        todo = np.flatnonzero(span < NARROW)
        while len(todo):
            some, wider, place = low.take(todo), span.take(todo) << WORD, at.take(todo)
            flat[place] = some >> FLUSH
            at[todo] = place + 1
            low[todo], span[todo] = (some & _BELOW) << WORD, wider
            todo = todo[wider < NARROW]
    flat[at] = (low + _BELOW) >> FLUSH
    used = at + 1 - begin
    words = words[:, :used.max()]
    while (over := words >> np.uint32(16)).any():
        words &= np.uint32(0xFFFF)
        words[:, :-1] += over[:, 1:]
    return [model.to_bytes(), *(w[:k].tobytes() for w, k in zip(words.astype("<u2"), used.tolist()))]


def decode_blocks(blocks: list[bytes], total: int) -> np.ndarray:
    """The ids of ``encode_blocks``, given how many they are."""
    if not total:
        return np.zeros(0, "<u4")
    model, blocks = _Model.from_bytes(blocks[0]), blocks[1:]
    count, steps = _shape(total)
    words = np.zeros((count, max(map(len, blocks)) // 2 + 4), "<u2")
    for row, block in zip(words, blocks):
        row[:len(block) // 2] = np.frombuffer(block, "<u2")
    flat, at = words.reshape(-1), np.arange(count) * words.shape[1] + 3
    code, span = np.zeros(count, np.uint64), np.full(count, 1 << 48, np.uint64)
    for k in range(3):
        code = code << WORD | words[:, k]
    table = np.zeros((steps + 2, count), np.uint32)
    for t in range(steps):
        a, b, row = _guess(model.two, model.one, table[t + 1], table[t])
        span >>= model.total_bits
        value = code // span
        missed, neither = value >= model.start.take(row + _ONE), value >= model.start.take(row + _TWO)
        now = np.where(missed, b, a)
        row += missed
        row += neither
        start, size = model.start.take(row), model.size.take(row)
        rest = np.flatnonzero(neither)
        if len(rest):
            before, share = start.take(rest), size.take(rest)
            which = model.number.take((value.take(rest) - before) // share)
            now[rest] = model.ids.take(which)
            start[rest] = before + model.starts.take(which) * share
            size[rest] = model.sizes.take(which) * share
        table[t + 2] = now
        code -= start * span
        span *= size
        todo = np.flatnonzero(span < NARROW)
        while len(todo):
            wider, place = span.take(todo) << WORD, at.take(todo)
            code[todo] = code.take(todo) << WORD | flat.take(place)
            at[todo] = place + 1
            span[todo] = wider
            todo = todo[wider < NARROW]
    return table[2:].T.reshape(-1)[:total].astype("<u4")
