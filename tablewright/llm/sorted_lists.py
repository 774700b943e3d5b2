"""Compress sorted lists of non-negative integers into binary values using delta encoding and Rice coding.

Each value holds a header, the low bits (remainder) of every delta, then each quotient in unary as zeros ended by a one.
For uniformly distributed numbers such as hashes, this is within a small fraction of a bit of the theoretical minimum.
"""

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    expand_segments,
)

# ``width`` is the Rice parameter: the number of bits in each remainder.
_HEADER_DTYPE = np.dtype([("width", "u1"), ("length", "<u4")])


def encode_sorted_lists(numbers: np.ndarray, list_starts: np.ndarray) -> pa.Array:
    """Encode the lists that begin at ``list_starts`` as one binary value each. Lists must be non-empty."""
    deltas = np.diff(numbers, prepend=0)
    lengths = np.diff(list_starts, append=len(numbers))
    deltas[list_starts] = numbers[list_starts]
    widths = (
        np.log2(np.maximum(numbers[list_starts + lengths - 1] / lengths, 1))
        .astype(np.int64)
        .clip(max=62)
    )
    list_indices, item_indices = expand_segments(lengths)
    item_widths = widths[list_indices]
    unary_offsets = lengths_to_offsets((deltas >> item_widths) + 1)
    sizes = (
        _HEADER_DTYPE.itemsize
        + (
            lengths * widths
            + unary_offsets[list_starts + lengths]
            - unary_offsets[list_starts]
            + 7
        )
        // 8
    )
    offsets = lengths_to_offsets(sizes)
    payload_starts = 8 * (offsets[:-1] + _HEADER_DTYPE.itemsize)
    bits = np.zeros(8 * offsets[-1], bool)

    bit_positions = payload_starts[list_indices] + item_indices * item_widths
    remainders = deltas & (1 << item_widths) - 1
    for bit in range(widths.max(initial=0)):
        bits[bit:][bit_positions.compress(remainders & 1 << bit > 0)] = True
    bits[
        (payload_starts + lengths * widths - unary_offsets[list_starts] - 1)[
            list_indices
        ]
        + unary_offsets[1:]
    ] = True

    data = np.packbits(bits)
    headers = np.empty(len(list_starts), _HEADER_DTYPE)
    headers["width"], headers["length"] = widths, lengths
    data[_header_byte_indices(offsets)] = headers.view(np.uint8)
    return binary_array(data, sizes)


def decode_sorted_lists(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values, returning the concatenated lists and the length of each list."""
    data, offsets = byte_view(values)
    headers = data[_header_byte_indices(offsets)].view(_HEADER_DTYPE)
    bits = np.unpackbits(data).view(bool)
    widths = headers["width"].astype(np.int64)
    lengths = headers["length"].astype(np.int64)
    list_indices, item_indices = expand_segments(lengths)
    payload_starts = 8 * (offsets[:-1].astype(np.int64) + _HEADER_DTYPE.itemsize)
    item_widths = widths[list_indices]

    bit_positions = payload_starts[list_indices] + item_indices * item_widths
    low_parts = np.zeros(len(list_indices), np.int64)
    for bit in reversed(range(widths.max(initial=0))):
        low_parts = low_parts << 1 | bits[bit:].take(bit_positions, mode="clip")
    low_parts = lengths_to_offsets(low_parts & (1 << item_widths) - 1)

    set_bit_positions = np.flatnonzero(bits)
    unary_starts = payload_starts + lengths * widths
    high_parts = (
        set_bit_positions[
            np.searchsorted(set_bit_positions, unary_starts)[list_indices]
            + item_indices
        ]
        - unary_starts[list_indices]
        - item_indices
    )
    return (high_parts << item_widths) + low_parts[1:] - low_parts[
        lengths_to_offsets(lengths)[:-1]
    ][list_indices], lengths


def _header_byte_indices(offsets: np.ndarray) -> np.ndarray:
    return np.add.outer(offsets[:-1], np.arange(_HEADER_DTYPE.itemsize)).ravel()
