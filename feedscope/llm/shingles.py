"""Words and word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A text is lower-cased (A-Z only) and cut into words: maximal runs of bytes
other than space and the control characters 9 to 13. A document's set is the
distinct hashes of every five consecutive words; a shorter text is one shingle
holding all its words, and a text without words has an empty set.

Everything runs on the Arrow string buffers of a batch with numpy, so the cost
per word is a few array operations, whatever the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WIDTH = 5

_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MIX = [np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]
#: Factors that tell the places of a shingle's words apart.
_PLACES = [np.uint64(pow(0xD1342543DE82EF95, k + 1, 2**64)) for k in range(16)]
#: Bytes hashed at once; a longer text is still hashed whole.
_CHUNK = 1 << 19


@cache
def _powers(base: int, log2: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, 2**log2 of them."""
    out = np.ones(1, dtype=np.uint64)
    for k in range(log2):
        out = np.concatenate((out, out * np.uint64(pow(base, 2**k, 2**64))))
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """The words of some consecutive texts."""

    data: np.ndarray  #: bytes of the texts, a space before each
    starts: np.ndarray  #: place of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray  #: number of words per text
    sums: np.ndarray  #: running sums that give the hash of any stretch of data

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of other stretches of data than whole words."""
        return _hash(self.sums, starts, ends)


def _hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = _powers(_BASE_INVERSE, int(len(sums)).bit_length())[starts]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def words(column: pa.Array) -> Iterator[Words]:
    """Words of a string column, some texts at a time; a null text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
        last = min(last, len(column))
        yield _words(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


def _words(offsets: np.ndarray, data: np.ndarray) -> Words:
    n = len(offsets) - 1
    begins = offsets[:-1] + np.arange(n)
    spaced = np.insert(data, offsets[:-1], 32)
    space = _SPACE[spaced]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], np.append(edge[1::2], len(spaced)) if len(edge) % 2 else edge[1::2]
    log2 = int(len(spaced)).bit_length()
    sums = np.zeros(len(spaced) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[spaced] * _powers(_BASE, log2)[:len(spaced)], out=sums[1:])
    first = np.searchsorted(starts, begins)
    return Words(spaced, starts, ends, _hash(sums, starts, ends), np.diff(np.append(first, len(starts))), sums)


def shingle_sets(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text: (offsets, hashes)."""
    sizes, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
    for some in words(column):
        held, count = some.counts, len(some.hashes)
        padded = np.concatenate((some.hashes, np.zeros(width, np.uint64)))
        value = sum(padded[k:k + count] * _PLACES[k] for k in range(width))
        own = np.where(held < width, np.minimum(held, 1), held - width + 1)
        begins = np.cumsum(held) - held
        for i in np.flatnonzero((held > 0) & (held < width)):
            few = some.hashes[begins[i]:begins[i] + held[i]]
            value[begins[i]] = np.sum(few * np.array(_PLACES[:held[i]]), keepdims=True)[0] ^ np.uint64(held[i])
        place = np.arange(int(own.sum())) + np.repeat(begins - (np.cumsum(own) - own), own)
        value = mix(value[place])
        ends = np.cumsum(own)
        for a, b in zip((ends - own).tolist(), ends.tolist()):
            value[a:b].sort()
        new = np.ones(len(value), dtype=bool)
        new[1:] = value[1:] != value[:-1]
        new[(ends - own)[own > 0]] = True
        sizes.append(np.diff(np.concatenate(([0], np.cumsum(new)))[np.concatenate(([0], ends))]))
        parts.append(value[new])
    return np.cumsum(np.concatenate(sizes)), np.concatenate(parts)
