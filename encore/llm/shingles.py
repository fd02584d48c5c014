"""Hashes of words and word shingles for whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed together; a longer word is hashed on its own.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
# Bytes of text handled at once, so that a task's memory doesn't depend on text length.
BATCH_BYTES = 4 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most BATCH_BYTES of text, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + BATCH_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class ShingleHasher:
    """Hashes runs of ``size`` words of lower-cased texts.

    Words are separated by ASCII white space. A text of fewer than ``size``
    words has one shingle of all of them; a null text or one without words has
    none.
    """

    def __init__(self, size: int):
        self.factors = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
        self.up = _powers(BASE, CHUNK_BYTES)
        self.down = _powers(pow(BASE, -1, 2**64), CHUNK_BYTES)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in turn, and the number of words of each."""
        lowered = pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), "")
        if isinstance(lowered, pa.ChunkedArray):
            lowered = lowered.combine_chunks()
        bounds = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
        data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        inside = ~SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, "right")))
            hashes[at:stop] = self._hash(data, low, starts[at:stop], ends[at:stop])
            at = stop
        return mixed(hashes), np.diff(np.searchsorted(starts, bounds))

    def _hash(self, data: np.ndarray, low: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = int(ends[-1] - low)
        up = self.up if length <= CHUNK_BYTES else _powers(BASE, length)
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum((data[low : ends[-1]].astype(np.uint64) + np.uint64(1)) * up[:length], out=sums[1:])
        return (sums[ends - low] - sums[starts - low]) * self.down[starts - low]

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of all texts in turn, and the number of each text's."""
        words, lengths = self.words(texts)
        ends = np.repeat(np.cumsum(lengths), lengths)
        place = np.arange(len(words))
        size = len(self.factors)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        total = np.zeros(len(words), np.uint64)
        for k, factor in enumerate(self.factors):
            total += np.where(place + k < ends, padded[k : k + len(words)], np.uint64(0)) * factor
        short = np.repeat(lengths < size, lengths)
        begins = ends - np.repeat(lengths, lengths)
        whole = np.where(short, place == begins, place + size <= ends)
        return mixed(total[whole]), np.where(lengths < size, np.minimum(lengths, 1), lengths - size + 1)
