"""Varint encoding for lists of non-negative integers: 7 bits per byte, with the high bit marking each first byte."""

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import binary_array, byte_view, expand_segments


def encode_varints(numbers: np.ndarray, list_offsets: np.ndarray) -> pa.Array:
    """Encode the lists starting at ``list_offsets`` as one binary value each. Lists must be non-empty."""
    n_bytes = 1 + np.searchsorted(1 << np.arange(7, 63, 7), numbers, "right")
    number_idx, byte_idx = expand_segments(n_bytes)
    data = (numbers[number_idx] >> 7 * byte_idx & 127 | (byte_idx == 0) << 7).astype(
        np.uint8
    )
    return binary_array(data, np.add.reduceat(n_bytes, list_offsets))


def decode_varints(encoded: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of integers and the length of each list."""
    data, offsets = byte_view(encoded)
    varint_starts = np.flatnonzero(data > 127)
    _, byte_idx = expand_segments(np.diff(varint_starts, append=len(data)))
    numbers = np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * byte_idx, varint_starts
    )
    return numbers, np.diff(np.searchsorted(varint_starts, offsets))
