"""Whole texts as NumPy arrays inside Arrow tasks: bytes, words and hashes of any span.

A group of texts is one byte array plus offsets, so words and n-grams of
thousands of documents are found and hashed by a few vector operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 2 << 20
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, GROUP_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class SpanHashes:
    """64-bit hashes of any spans of a sequence of codes, each in constant time.

    Equal spans have equal hashes wherever they stand and in whichever task.
    """

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset at which each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def byte_set(chars: bytes, inverted: bool = False) -> np.ndarray:
    """Lookup table that is true for the given byte values."""
    table = np.full(256, inverted)
    table[list(chars)] = not inverted
    return table


NOT_SPACE = byte_set(SPACE, inverted=True)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = inside[1:-1][edges]
    edges = offsets[1:][np.diff(offsets) > 0] - 1
    ends[edges] = inside[1:-1][edges]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and the index of each text's first word (one more at the end)."""
    starts, ends, first = word_spans(data, offsets, word_bytes)
    return SpanHashes(BYTE_CODES[data]).of(starts, ends), first


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of every window of ``length`` items that lies in one text, and the windows' count per text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return spread(first[:-1], counts), counts


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive integers from each ``starts[i]``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True where one of the spans lies."""
    depth = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(depth)[:length] > 0


def by_text_group(
    work: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch], text: str = "text", limit: int = GROUP_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``work(rows, data, offsets)`` on groups of rows.

    A group holds about ``limit`` bytes of text, or one longer text, so memory
    depends neither on the batch size nor on the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text))
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
                yield work(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
                at = to

    return run


def binaries(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values`` as one binary value each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts * values.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def from_binaries(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of :func:`binaries`, and how many each row has."""
    column = pc.fill_null(column, b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    if not len(column) or data is None or at[-1] == at[0]:
        return np.zeros(0, dtype), np.zeros(len(column), np.int64)
    return np.frombuffer(data.slice(at[0], at[-1] - at[0]), dtype), np.diff(at) // size
