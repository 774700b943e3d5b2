"""Build a shard's suffix array with DC3, the difference cover modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from tablewright.llm.arrays import uint64_read_offsets, sliding_uint64, find_runs


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions of ``symbols`` (non-negative integers), sorted by the first ``depth`` symbols.

    Suffixes that share a prefix of that length are adjacent, in unspecified order. The recursion therefore stops
    after log3(depth) levels, regardless of repeat length.
    """
    n, n_triples = len(symbols), -(-len(symbols) // 3)
    text = np.zeros(3 * n_triples + 3, np.int64)
    text[:n] = symbols
    text[:n] += 1
    base = max(int(text.max()), 2 * n_triples) + 1
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the sample positions (1 or 2 modulo 3) by their triples. Break ties by replacing each
    # triple with its rank and recursively sorting the suffixes of the reduced string.
    sample = np.concatenate(
        (np.arange(1, 3 * n_triples, 3), np.arange(2, 3 * n_triples, 3))
    )
    triples = pairs[sample] * base + text[sample + 2]
    order = np.argsort(triples)
    _, run_lengths = find_runs(triples[order])
    if depth > 3 and len(run_lengths) < len(sample):
        triple_ranks = np.empty_like(order)
        triple_ranks[order] = np.repeat(np.arange(len(run_lengths)), run_lengths)
        order = suffix_array(triple_ranks, -(-depth // 3))
    sample = sample[order]
    rank = np.zeros_like(text)
    rank[sample] = np.arange(1, len(sample) + 1)

    # After one or two symbols, a non-sample and a sample suffix both reach sample positions, whose ranks break ties.
    symbol_keys = text[:-1] * base + rank[1:]
    pair_keys = pairs[:-1] * base + rank[2:]
    non_sample = 3 * np.argsort(symbol_keys[: 3 * n_triples : 3])
    n_smaller = np.searchsorted(
        symbol_keys[sample[order < n_triples]], symbol_keys[non_sample]
    )
    n_smaller += np.searchsorted(
        pair_keys[sample[order >= n_triples]], pair_keys[non_sample]
    )
    merged = np.insert(sample, np.maximum.accumulate(n_smaller), non_sample)
    return merged[merged < n]


def first_occurrences(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Map each position to the first occurrence of the ``width`` symbols starting there.

    ``width`` symbols must span at least eight bytes. ``offsets`` splits the symbols into strings. Matches never
    cross a string boundary, so a position too close to the end of its string maps to itself.
    """
    first = np.arange(len(symbols))
    in_bounds = np.repeat(offsets[1:], np.diff(offsets)) - first >= width
    order = suffix_array(symbols, width)
    order = order[in_bounds[order]]

    uint64_windows = sliding_uint64(symbols)
    byte_offsets = order * symbols.itemsize
    is_group_start = np.zeros(len(order), bool)
    is_group_start[:1] = True
    for shift in uint64_read_offsets(width * symbols.itemsize):
        values = uint64_windows[shift:][byte_offsets]
        is_group_start[1:] |= values[1:] != values[:-1]
    group_starts = np.flatnonzero(is_group_start)
    first[order] = np.repeat(
        np.minimum.reduceat(order, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    return first
