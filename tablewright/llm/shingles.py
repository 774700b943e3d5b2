"""Vectorized word shingling, and a bounded-size bitmap filter that prunes shingles before a join."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablewright.llm.arrays import (
    HASH_MULTIPLIERS,
    byte_view,
    mix64,
    sliding_uint64,
    find_true_runs,
)

MAX_FILTER_BITS = 1 << 28

_BITS_PER_SHINGLE = 1024

# Words are runs of ASCII letters, digits and non-ASCII characters; everything else maps to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Words:
    """The ASCII-lowercased words of a batch of binary texts. The words of text t start at index ``offsets[t]``."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = byte_view(texts)
        self._content = (
            np.insert(data, byte_offsets[1:], ord(" "))
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        data = np.frombuffer(self._content, np.uint8)
        self._starts, self._ends = find_true_runs(data != ord(" "))
        self.offsets = np.searchsorted(
            self._starts, byte_offsets + np.arange(len(byte_offsets))
        )

        # Hash only each word's length and its first and last eight bytes, since matches are verified in full.
        uint64_windows = sliding_uint64(data)
        lengths = (self._ends - self._starts).astype(np.uint64)
        excess_bits = 8 * (8 - np.minimum(lengths, 8))
        prefix = uint64_windows[self._starts] << excess_bits
        suffix = uint64_windows[np.maximum(self._ends - 8, self._starts)] << excess_bits
        self._hashes = mix64(mix64(prefix) + suffix + lengths)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every ``size``-word shingle. Shingles never span texts."""
        n = max(len(self._hashes) - size + 1, 0)
        hashes = np.zeros(n, np.uint64)
        for offset in range(size):
            hashes = hashes * HASH_MULTIPLIERS[1] + self._hashes[offset : offset + n]
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        positions = np.flatnonzero(text_ends[:n] - np.arange(n) >= size)
        return positions, hashes[positions].view(np.int64)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words from index ``start`` (inclusive) to ``end`` (exclusive)."""
        return (
            self._content[self._starts[start] : self._ends[end - 1]].split()
            if start < end
            else []
        )


class ShingleFilter(NamedTuple):
    """A shingle membership bitmap with no false negatives and few false positives, capped at :data:`MAX_FILTER_BITS`."""

    bitmap: Broadcast

    @classmethod
    def of(cls, shingles: DataFrame) -> "ShingleFilter":
        """Build a filter from the hashes in the ``shingle`` column."""
        n_bits = min(
            MAX_FILTER_BITS, _BITS_PER_SHINGLE << shingles.count().bit_length()
        )
        chunk_index = expr(f"(shingle & {n_bits - 1}) DIV 64")
        bitmap_chunks = shingles.groupBy(chunk_index).agg(
            expr("bit_or(1L << int(shingle & 63))")
        )
        indices, bits = (
            column.to_numpy() for column in bitmap_chunks.toArrow().columns
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[indices] = bits
        return cls(shingles.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8)))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the shingle hashes that may be in the set."""
        bitmap = self.bitmap.value
        return (
            bitmap[(hashes >> 3) & (len(bitmap) - 1)] >> (hashes & 7).astype(np.uint8)
            & 1
            == 1
        )
