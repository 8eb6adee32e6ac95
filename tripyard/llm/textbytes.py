"""Vectorised views of Arrow string columns: bytes, words and 64-bit word hashes.

Operators that look at every word of every text read an Arrow batch as one
byte buffer with row offsets and work on whole arrays. Batches are cut into
slices of about ``SLICE_BYTES`` of text, so memory follows the slice (or the
longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
#: Slice for work on distinct words, which pays off the more text it sees.
WORDS_AT_ONCE = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_FOLD = 0xD6E8FEB86659FD93
_U = np.uint64

# 256 fixed random values, one per byte, so that equal sums of bytes don't give equal hashes.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | _U(1)

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the bytes that lie in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words separated by ASCII white space.
SPACED_WORDS = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII digits, letters and any non-ASCII character.
ALNUM_WORDS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null row is an empty text. offsets has one entry more than rows."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32, len(column) + 1, column.offset * (8 if wide else 4)) if offsets else np.zeros(1)
    offsets = offsets.astype(np.int64)
    start, end = (offsets[0], offsets[-1]) if len(column) else (0, 0)
    values = np.frombuffer(data, np.uint8, end - start, start) if data and end > start else np.zeros(0, np.uint8)
    return values, offsets - start


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds at most ``limit`` bytes of ``text``, or a single row."""
    column = batch.column(batch.schema.get_field_index(text))
    _, offsets = text_buffer(column)
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) >= n:
        return
    size = max(1 << 16, n + n // 4)

    def series(base: int) -> np.ndarray:
        out = np.full(size, _U(base))
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    _powers, _inverses = series(_BASE), series(pow(_BASE, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> _U(32))
    h = h * _U(_FOLD)
    h ^= h >> _U(29)
    h *= _U(_BASE)
    h ^= h >> _U(32)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    _grow_powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[values] * _powers[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * _inverses[starts])


class Words:
    """Words of a text column: byte ranges, row of each word, first word of each row, hashes."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray, lower: bool = True):
        self.values, self.offsets = text_buffer(column)
        if lower:
            self.values = LOWER[self.values]
        n = len(self.values)
        inside = np.zeros(n + 1, bool)
        inside[:n] = word_bytes[self.values]
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1]
        row_starts = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[row_starts] = inside[row_starts]
        self.starts = np.flatnonzero(begins)
        stops = inside[:n] & ~inside[1:]
        stops[row_starts[1:] - 1] = inside[row_starts[1:] - 1]
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = span_hashes(self.values, self.starts, self.ends)

    def window_hashes(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word index, hash) of every run of k words inside one row."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.rows[:n] == self.rows[k - 1 :])
        h = self.hashes[:n].copy()
        for i in range(1, k):
            h *= _U(_BASE)
            h += self.hashes[i : i + n]
        return at, mix(h[at] + _U(k))

    def distinct(self) -> tuple[np.ndarray, list[int], np.ndarray]:
        """(hashes, an index of each, position of every word's hash among them)."""
        hashes, index, place = np.unique(self.hashes, return_index=True, return_inverse=True)
        return hashes, index.tolist(), place

    def text(self, i: int) -> str:
        return self.values[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "surrogatepass")


class Recent:
    """A memory of up to about twice ``limit`` values that forgets those not asked for lately."""

    def __init__(self, limit: int):
        self.limit, self.new, self.old = limit, {}, {}

    def get(self, key):
        value = self.new.get(key)
        if value is None and (value := self.old.get(key)) is not None:
            self.put(key, value)
        return value

    def put(self, key, value) -> None:
        if len(self.new) >= self.limit:
            self.old, self.new = self.new, {}
        self.new[key] = value
