"""Words and word windows of whole text columns, as numpy arrays over Arrow buffers.

A batch of texts is one run of UTF-8 bytes. Word borders are found on bytes (every
separator is ASCII, so no character is ever cut), each word gets a 64-bit hash, and
a window of n words gets a hash of its word hashes. Nothing here is per row or per
word Python code, and no text is shortened.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts handled at once; one longer text is handled alone.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = np.uint64(0xD6E8FEB86659FD93)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, dtype=bool)
    for low, high in ranges:
        chosen[low:high + 1] = True
    return chosen


# Words are runs of anything but white space (space, tab, line feed to carriage return).
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
# Words are runs of ASCII letters, digits and any character outside ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """The words of several texts, in order.

    Word i spans bytes starts[i]:ends[i] of data and has hash hashes[i]; text k owns
    words first[k]:first[k + 1].
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of `length` words starting at each word, and which lie in one text."""
        total = len(self.hashes)
        out = np.zeros(total, dtype=np.uint64)
        whole = np.zeros(total, dtype=bool)
        if total >= length:
            span = total - length + 1
            rolled = self.hashes[:span].copy()
            for k in range(1, length):
                rolled *= _WINDOW
                rolled += self.hashes[k:k + span]
            out[:span] = mixed(rolled + np.uint64(length))
            text_end = np.repeat(self.first[1:], np.diff(self.first))
            whole[:span] = np.arange(length, total + 1) <= text_end[:span]
        return out, whole


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about BLOCK_BYTES of text, so memory does not follow batch sizes."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        row = 0
        while row < len(batch):
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), len(batch))
            yield batch.slice(row, end - row)
            row = end


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Find and hash the words of every text; `lower` folds A-Z only."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    if not len(starts):
        return Words(data, starts, ends, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(heads[-1] + lengths[-1]) - np.repeat(heads, lengths)
    factors = np.full(int(lengths.max()), _POSITION)
    factors[0] = 1
    np.multiply.accumulate(factors, out=factors)
    sums = np.add.reduceat(_BYTE_CODES[data[inside]] * factors[place], heads)
    hashes = mixed(sums + lengths.astype(np.uint64))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
