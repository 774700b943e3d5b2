"""Ragged arrays and hashes for the vectorised work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers one to one into evenly spread unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes = (hashes ^ (hashes >> 30)) * HASH_MULTIPLIERS[0]
    hashes = (hashes ^ (hashes >> 27)) * HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of pieces of these lengths: the number of its piece, and its place there."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the piece in which each position lies."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    is_head = np.ones(len(values), bool)
    is_head[1:] = values[1:] != values[:-1]
    heads = np.flatnonzero(is_head)
    return heads, np.diff(heads, append=len(values))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the end of each run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans that follow each other, touch or overlap, and have the same owner. They must be sorted by start."""
    is_head = np.ones(len(starts), bool)
    is_head[1:] = (starts[1:] > np.maximum.accumulate(ends)[:-1]) | (
        owners[1:] != owners[:-1]
    )
    heads = np.flatnonzero(is_head)
    return starts[heads], np.maximum.reduceat(ends, heads), owners[heads]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut spans into parts of at most ``longest``: their starts, their ends and the spans they come from."""
    span, part = expand_segments(-((starts - ends) // longest))
    part_starts = starts[span] + part * longest
    return part_starts, np.minimum(part_starts + longest, ends[span]), span


def iter_batch_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to less than ``budget``, not counting the last item of each."""
    for head, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // budget)):
        yield slice(int(head), int(head + length))


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, with their offsets. A null has no bytes."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(items: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The bytes of ``items`` as binary values of so many items each."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def extract_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """The bytes of each span."""
    content = data.tobytes()
    return [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """At each byte position of ``data``, the next eight bytes as one little-endian number; zeros follow the end."""
    return np.ndarray(data.nbytes + 1, "<u8", data.tobytes() + bytes(8), strides=1)


def uint64_read_offsets(n_bytes: int) -> list[int]:
    """Where to read octets so as to cover exactly ``n_bytes``, which must be eight or more."""
    return [*range(0, n_bytes - 8, 8), n_bytes - 8]
