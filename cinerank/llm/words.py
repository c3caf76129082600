"""Fast word hashing over Arrow string columns.

Words are runs of characters other than the six ASCII white-space characters.
All hashes are 64-bit and depend only on the bytes, so every task of a job,
and a task run again after a lost executor, computes the same values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: White space is class 0 and everything else class 1.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[32, 9, 10, 11, 12, 13]] = 0
_SEGMENT_BYTES = 1 << 19


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), salt=7)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse modulo 2**64."""
    if len(_powers[inverse]) < n:
        steps = np.full(max(n, 1 << 16), _INVERSE if inverse else _BASE)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n > 1 << 22:
            return table
        _powers[inverse] = table
    return _powers[inverse][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, independent of where the range lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(len(values) + 1, inverse=True)[starts])


@dataclass
class Words:
    """The words of some consecutive rows of a string column."""

    first_row: int
    bounds: np.ndarray  #: words of row i (from first_row) are bounds[i]:bounds[i + 1]
    starts: np.ndarray  #: byte positions in ``data``
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of a string column; null counts as empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    return offsets.astype(np.int64), np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


def word_chunks(texts: pa.Array, classes: np.ndarray = WORD_CLASSES, chunk_bytes: int = 1 << 20) -> Iterator[Words]:
    """Split and hash the words of every text, in chunks of whole rows.

    A word is a run of bytes of the same class, other than class 0.  A chunk
    holds about ``chunk_bytes`` of text, or one longer text, so that memory does
    not depend on the size of the Arrow batch.
    """
    offsets, data = string_buffers(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        yield _words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], classes, row)
        row = end


def _words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, first_row: int) -> Words:
    kinds = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kinds[1:] != kinds[:-1]
    edge[offsets] = True  # neighbouring texts never share a word
    edges = np.flatnonzero(edge)
    inside = np.flatnonzero(kinds[edges[:-1]])
    starts, ends = edges[inside], edges[inside + 1]
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        until = max(word + 1, int(np.searchsorted(ends, starts[word] + _SEGMENT_BYTES, "right")))
        base = starts[word]
        hashes[word:until] = range_hashes(_BYTE_VALUE[data[base:ends[until - 1]]], starts[word:until] - base,
                                          ends[word:until] - base)
        word = until
    return Words(first_row, np.searchsorted(starts, offsets), starts, ends, hashes, data)
