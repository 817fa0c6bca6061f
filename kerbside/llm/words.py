"""Words of texts as 64-bit hashes, in batches of bounded size.

A word is a run of characters other than the space and the ASCII control
characters tab to carriage return; ASCII capitals count as small letters.
These helpers run inside tasks, on Arrow batches that Spark hands out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


class Remembered(dict):
    """Values of a function by argument; emptied by `trim` once it holds `limit` of them, so memory stays bounded."""

    def __init__(self, function, limit: int = 400_000):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about `most` bytes at most; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 texts; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def word_hashes(texts: list[bytes], known: Remembered) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order."""
    known.trim()
    for text in texts:
        words = text.lower().split()
        yield np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def remembered_hashes(limit: int = 400_000) -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest, limit)


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` words; of fewer words, one for the whole sequence; of none, nothing."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return mixed
