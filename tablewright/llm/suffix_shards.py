"""Partition the suffixes of a corpus into shards so that suffixes with the same prefix are co-located.

A *window* is the prefix of a suffix. Its *anchor* is its minimizer, the smallest hash of its fixed-length substrings,
so equal windows have equal anchors, and about a dozen consecutive windows usually share one. Blocks report their
anchors, and each anchor gets one shard assignment for all its windows:

* none, if it occurs in only one document, since its windows cannot occur in another;
* the shard of one text region containing it, if it is rare, so that a duplicated passage is shuffled in one piece;
* a shard chosen by hashing the anchor, if it is frequent, to avoid skew from heavily duplicated documents;
* :data:`HOT_ANCHOR`, if it would fill a shard by itself, in which case its windows are partitioned individually.

Hashes only determine partitioning. A collision adds work but never changes the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.arrays import (
    HASH_MULTIPLIERS,
    binary_array,
    byte_view,
    merge_spans,
    mix64,
    uint64_read_offsets,
    sliding_uint64,
    find_segment_indices,
    find_runs,
)
from tablewright.llm.blocks import Block, BlockedCorpus

HOT_ANCHOR = -1

_RARE_ANCHOR_THRESHOLD = 32
_HOT_ANCHOR_THRESHOLD = 4096
_REGIONS_PER_BLOCK = 256
_COUNT_LIMIT = 255

# Hash in chunks that fit in the CPU cache.
_STEP = 1 << 15

# There are too many anchors for one row each, so each (block, bucket) pair is shuffled as an array of these records.
# The bucket is the upper 32 bits of an anchor, and the record holds the lower 32.
_ANCHOR_COUNT_DTYPE = np.dtype(
    [("anchor", "<u4"), ("region", "u1"), ("count", "u1"), ("in_two_documents", "?")]
)
_ASSIGNMENT_DTYPE = np.dtype([("anchor", "<u4"), ("shard", "<i4")])
_RECORDS_SCHEMA = "block int, bucket int, records binary"


@dataclass(frozen=True)
class SuffixShards:
    """Partitions ``width``-byte windows into ``n_shards`` shards, counting their anchors in ``n_buckets`` buckets."""

    width: int
    n_buckets: int
    n_shards: int

    def stretches(
        self, block: Block, assignments: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and shard of each run of window positions in ``block`` assigned to the same shard."""
        records, buckets = _unpack(assignments, _ASSIGNMENT_DTYPE, "bucket")
        assigned_anchors = buckets << 32 | records["anchor"]
        order = np.argsort(assigned_anchors)
        starts, ends, anchors = self.anchors(block)
        indices = np.searchsorted(assigned_anchors[order], anchors)
        found = np.append(assigned_anchors[order], -1)[indices] == anchors
        return merge_spans(
            starts[found], ends[found], records["shard"][order[indices[found]]]
        )

    def anchors(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and anchor of each run of window positions that share a document and an anchor."""
        n_windows = len(block.data) - self.width + 1
        run_starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for start in range(0, n_windows, _STEP):
            minimizers = _compute_minimizers(
                block.data[start : start + _STEP + self.width - 1], self.width
            )
            chunk_run_starts, _ = find_runs(minimizers)
            run_starts.append(start + chunk_run_starts)
            hashes.append(minimizers[chunk_run_starts])
        run_starts = np.concatenate(run_starts)
        hashes = np.concatenate(hashes)
        window_limits = np.maximum(
            block.offsets[1:] - self.width + 1, block.offsets[:-1]
        )
        boundaries = np.sort(
            np.concatenate((run_starts, block.offsets[:-1], window_limits))
        )
        starts, ends = boundaries[:-1], boundaries[1:]
        is_valid = (starts < ends) & (
            ends <= window_limits[find_segment_indices(block.offsets[:-1], starts)]
        )
        starts, ends = starts[is_valid], ends[is_valid]
        return (
            starts,
            ends,
            (
                mix64(hashes[find_segment_indices(run_starts, starts)])
                % (self.n_buckets << 32)
            ).astype(np.int64),
        )

    def report(self, block: Block) -> pa.Table:
        """Return a count record for each distinct anchor in a block, packed into one row per bucket."""
        starts, ends, anchors = self.anchors(block)
        order = np.argsort(anchors)
        run_starts, _ = find_runs(anchors[order])
        doc_ids = block.id_at(starts)[order]
        distinct_anchors = anchors[order[run_starts]]
        # In periodic text one anchor can cover an arbitrarily long run, so weight each run by its length.
        counts = np.add.reduceat(1 + (ends - starts)[order] // self.width, run_starts)
        records = np.empty(len(run_starts), _ANCHOR_COUNT_DTYPE)
        records["anchor"] = distinct_anchors & 0xFFFFFFFF
        records["region"] = (
            np.minimum.reduceat(starts[order], run_starts)
            * _REGIONS_PER_BLOCK
            // max(len(block.data), 1)
        )
        records["count"] = np.minimum(counts, _COUNT_LIMIT)
        records["in_two_documents"] = np.minimum.reduceat(
            doc_ids, run_starts
        ) < np.maximum.reduceat(doc_ids, run_starts)
        return _pack(
            records, np.full(len(run_starts), block.number), distinct_anchors >> 32
        )

    def answer(self, anchor_counts: pa.Table) -> pa.Table:
        """Assign a shard to each shared anchor in one bucket, grouping the results by the blocks that reported it."""
        bucket = anchor_counts["bucket"][0].as_py()
        records, blocks = _unpack(anchor_counts, _ANCHOR_COUNT_DTYPE, "block")
        order = np.argsort(records["anchor"])
        run_starts, n_blocks = find_runs(records["anchor"][order])
        counts = records["count"][order].astype(np.int64)
        totals = np.add.reduceat(counts, run_starts)
        region_hashes = np.minimum.reduceat(
            mix64(blocks * _REGIONS_PER_BLOCK + records["region"])[order], run_starts
        )
        partition_hashes = mix64(
            np.where(
                totals <= _RARE_ANCHOR_THRESHOLD,
                region_hashes,
                records["anchor"][order[run_starts]],
            )
        )
        shards = (partition_hashes % self.n_shards).astype(np.int32)
        shards[
            (totals > _HOT_ANCHOR_THRESHOLD)
            | (np.maximum.reduceat(counts, run_starts) == _COUNT_LIMIT)
        ] = HOT_ANCHOR

        assignments = np.empty(len(records), _ASSIGNMENT_DTYPE)
        is_shared = records["in_two_documents"].copy()
        assignments["anchor"] = records["anchor"]
        assignments["shard"][order] = np.repeat(shards, n_blocks)
        is_shared[order] |= np.repeat(n_blocks > 1, n_blocks)
        return _pack(
            assignments[is_shared], blocks[is_shared], np.full(is_shared.sum(), bucket)
        )


def assign_shards(corpus: BlockedCorpus, shards: SuffixShards) -> DataFrame:
    """Return each block's shard assignments for the anchors that occur in more than one document."""
    anchor_counts = corpus.scan(shards.report, _RECORDS_SCHEMA)
    return anchor_counts.groupBy("bucket").applyInArrow(
        lambda rows: shards.answer(rows), _RECORDS_SCHEMA
    )


def _compute_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the smallest n-gram hash in each window of ``data``, using n-grams a little over half the window width."""
    ngram_length = max(8, width * 4 // 7)
    uint64_windows = np.ascontiguousarray(sliding_uint64(data))
    n = len(data) - ngram_length + 1
    hashes = np.zeros(n, np.uint64)
    for offset in uint64_read_offsets(ngram_length):
        hashes ^= uint64_windows[offset : offset + n]
        hashes *= HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32
    n_covered = 1
    ngrams_per_window = width - ngram_length + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _pack(records: np.ndarray, blocks: np.ndarray, buckets: np.ndarray) -> pa.Table:
    run_starts, lengths = find_runs(blocks << 32 | buckets)
    key_columns = {
        "block": blocks[run_starts].astype(np.int32),
        "bucket": buckets[run_starts].astype(np.int32),
    }
    return pa.table(key_columns | {"records": binary_array(records, lengths)})


def _unpack(
    rows: pa.Table, dtype: np.dtype, key_column: str
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = byte_view(rows["records"])
    return data.view(dtype), np.repeat(
        rows[key_column].to_numpy().astype(np.int64), np.diff(offsets) // dtype.itemsize
    )
