"""Words of many texts at once, as numpy arrays over Arrow string buffers.

Executors hand texts to Python as Arrow columns.  The functions here look at
the UTF-8 bytes of a few thousand texts together instead of walking each text
in Python, so hashing every word of a document costs nanoseconds, not
microseconds.  Memory stays bounded: a chunk ends after ``CHUNK_BYTES``
bytes, and a longer text makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A 64-bit code per byte value; A-Z share the codes of a-z if ``fold_case``."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


EXACT, FOLDED = byte_codes(False), byte_codes(True)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true for the byte values in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Bytes of words split at ASCII white space.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Texts:
    """Rows ``first`` to ``first + n`` of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Consecutive rows of a string column, about ``limit`` bytes at a time; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, where, raw = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = np.full(max(n, CHUNK_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        step[0] = 1
        _powers[kind] = np.cumprod(step, dtype=np.uint64)
    return _powers[kind][:n]


def prefix_hash(data: np.ndarray, codes: np.ndarray = EXACT) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` turns two of its values into a span's hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power("up", len(data)), out=out[1:], dtype=np.uint64)
    return out


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal spans have equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _power("down", len(prefix))[starts])


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of maximal runs of equal non-zero values that lie within one text."""
    if not len(kind):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.empty(len(kind), bool)
    new[0] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:])
    begins = offsets[:-1]
    new[begins[begins < len(kind)]] = True
    at = np.flatnonzero(new)
    ends = np.append(at[1:], len(kind))
    keep = kind[at] != 0
    return at[keep], ends[keep]


@dataclass
class Words:
    """Words of a chunk: byte spans, hashes, and ``offsets`` of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def words(texts: Texts, kinds: np.ndarray = NOT_SPACE, codes: np.ndarray = EXACT) -> Words:
    """Words of each text: maximal runs of bytes of one kind (0: between words)."""
    starts, ends = runs(kinds[texts.data], texts.offsets)
    return Words(starts, ends, span_hash(prefix_hash(texts.data, codes), starts, ends),
                 np.searchsorted(starts, texts.offsets))


def ngrams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every run of ``n`` words within one text."""
    total = len(found.hashes)
    if total < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = total - n + 1
    h = np.zeros(size, np.uint64)
    for k in range(n):
        h = h * np.uint64(_BASE) + found.hashes[k:k + size]
    inside = np.ones(size, bool)
    for end in found.offsets[1:-1]:
        inside[max(0, end - n + 1):end] = False
    at = np.flatnonzero(inside)
    return mix(h[at]), at


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def span_items(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of the items of many spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
