"""Exact substring deduplication against earlier documents, using a distributed suffix array.

Suffixes are partitioned into shards by prefix (:mod:`~tablewright.llm.suffix_shards`). Each shard sorts its suffixes
with the difference-cover algorithm, compares adjacent prefixes, and sends duplicate spans back to their source blocks.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tablewright.llm.arrays import (
    byte_view,
    extract_spans,
    lengths_to_offsets,
    iter_batch_slices,
    find_runs,
    split_spans,
    find_true_runs,
    expand_segments,
)
from tablewright.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Spans
from tablewright.llm.difference_cover import first_occurrences
from tablewright.llm.suffix_shards import HOT_ANCHOR, SuffixShards, assign_shards

# Sorting needs about 150 bytes of memory per suffix, so shards are smaller than blocks.
_SHARDS_PER_BLOCK = 8
_HOT_BATCH_SIZE = 1 << 19

# ``passage`` occurs at ``starts`` in ``block``, within one document. It is null for a known duplicate.
_PASSAGES_SCHEMA = "shard int, block int, doc_id bigint, starts array<bigint>, length bigint, passage binary"


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    spans_column: str | None = "removed",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes`` window that also occurs in a document with a smaller ``doc_id``.

    Returns all rows and columns, with ``text`` deduplicated. ``spans_column`` lists the maximal (start, end) byte
    spans removed, replacing any column of that name. Matches are computed on the original input, may overlap and
    never cross documents. Binary ``text`` is cut at exact byte offsets; strings keep partially covered characters.

    Null and empty texts are unchanged. Rows that share an id, including duplicate rows, are not deduplicated against
    each other; null ids sort last. An empty corpus returns no rows. ``block_bytes`` bounds per-task memory, unless a
    single text exceeds it, and does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")
    corpus = BlockedCorpus(documents, block_bytes)
    shards = SuffixShards(
        min_bytes, corpus.n_blocks, corpus.n_blocks * _SHARDS_PER_BLOCK
    )
    passages = corpus.revisit(
        assign_shards(corpus, shards),
        partial(_build_shard_passages, shards),
        _PASSAGES_SCHEMA,
    )
    repeats = passages.groupBy("shard").applyInArrow(
        lambda rows: _find_shard_duplicates(rows, min_bytes),
        "block int, start bigint, end bigint",
    )
    return corpus.cut(repeats, _as_spans, spans_column)


def _as_spans(_: Block, repeats: pa.Table) -> Spans:
    return repeats["start"].to_numpy(), repeats["end"].to_numpy()


def _build_shard_passages(
    shards: SuffixShards, block: Block, assigned: pa.Table
) -> pa.Table:
    """Build a block's passages for the shuffle: the bytes of each run of windows assigned to the same shard."""
    starts, ends, shard_ids = shards.stretches(block, assigned)
    starts, ends, span_indices = split_spans(starts, ends, _HOT_BATCH_SIZE // 2)
    ends = ends + shards.width - 1
    shard_ids = shard_ids[span_indices]
    is_hot = shard_ids == HOT_ANCHOR
    tables = [_rows(block, shard_ids[~is_hot], starts[~is_hot], ends[~is_hot])]
    starts, ends = starts[is_hot], ends[is_hot]
    for batch_slice in iter_batch_slices(ends - starts, _HOT_BATCH_SIZE):
        tables += _deduplicate_hot_windows(
            shards, block, starts[batch_slice], ends[batch_slice]
        )
    return pa.concat_tables(tables)


def _deduplicate_hot_windows(
    shards: SuffixShards, block: Block, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Table]:
    """Sort hot-anchor suffixes within their block first, so each distinct window is shuffled only once."""
    passage_indices, local_offsets = expand_segments(ends - starts)
    positions = starts[passage_indices] + local_offsets
    doc_ids = block.id_at(starts)[passage_indices]
    first_indices = first_occurrences(
        block.data[positions], lengths_to_offsets(ends - starts), shards.width
    )
    is_duplicate = doc_ids[first_indices] < doc_ids

    run_starts, run_ends = find_true_runs(is_duplicate)
    block_shard_ids = np.full(len(run_starts), block.number)
    known_duplicates = _rows(
        block,
        block_shard_ids,
        positions[run_starts],
        positions[run_ends - 1] + shards.width,
        settled=True,
    )

    candidates = np.flatnonzero(
        ~is_duplicate & (positions + shards.width <= ends[passage_indices])
    )
    candidates = candidates[np.argsort(first_indices[candidates])]
    run_starts, n_occurrences = find_runs(first_indices[candidates])
    window_starts = positions[candidates[run_starts]]
    hashes = np.fromiter(
        map(
            xxh3_64_intdigest,
            extract_spans(block.data, window_starts, window_starts + shards.width),
        ),
        np.uint64,
    )
    occurrences = pa.ListArray.from_arrays(
        lengths_to_offsets(n_occurrences), positions[candidates]
    )
    return [
        known_duplicates,
        _rows(
            block,
            hashes % shards.n_shards,
            window_starts,
            window_starts + shards.width,
            occurrences,
        ),
    ]


def _rows(
    block: Block,
    shards: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    occurrences: pa.ListArray | None = None,
    settled: bool = False,
) -> pa.Table:
    n = len(starts)
    return pa.table(
        {
            "shard": shards.astype(np.int32),
            "block": np.full(n, block.number, np.int32),
            "doc_id": block.id_at(starts),
            "starts": (
                pa.ListArray.from_arrays(np.arange(n + 1), starts)
                if occurrences is None
                else occurrences
            ),
            "length": ends - starts,
            "passage": pa.array(
                [None] * n if settled else extract_spans(block.data, starts, ends),
                pa.binary(),
            ),
        }
    )


def _find_shard_duplicates(rows: pa.Table, width: int) -> pa.Table:
    """Return the spans of a shard's passages whose windows also occur in an earlier document."""
    rows = rows.sort_by("doc_id").combine_chunks()
    doc_ids = rows["doc_id"].to_numpy()

    # Dictionary-encode so identical passages enter the suffix array once, ordered by their earliest document.
    encoded = rows["passage"].chunk(0).dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy()
    data, offsets = byte_view(encoded.dictionary)
    min_doc_ids = np.full(len(offsets), doc_ids[-1])
    np.minimum.at(min_doc_ids, codes, doc_ids)
    byte_doc_ids = np.repeat(min_doc_ids[:-1], np.diff(offsets))
    run_starts, run_ends = find_true_runs(
        byte_doc_ids[first_occurrences(data, offsets, width)] < byte_doc_ids
    )

    # Remove only the matched spans from a passage's earliest document, and the whole passage from later ones.
    is_full_duplicate = (codes < 0) | (doc_ids > min_doc_ids[codes])
    duplicate_rows = np.flatnonzero(is_full_duplicate)
    earliest_rows = np.flatnonzero(~is_full_duplicate)
    span_offsets = np.searchsorted(run_starts, offsets)
    segment_indices, local_indices = expand_segments(
        np.diff(span_offsets)[codes[earliest_rows]]
    )
    earliest_rows = earliest_rows[segment_indices]
    span_indices = span_offsets[codes[earliest_rows]] + local_indices
    passage_offsets = offsets[codes[earliest_rows]]
    affected_rows = np.concatenate((duplicate_rows, earliest_rows))
    starts = np.concatenate(
        (
            np.zeros(len(duplicate_rows), np.int64),
            run_starts[span_indices] - passage_offsets,
        )
    )
    ends = np.concatenate(
        (
            rows["length"].to_numpy()[duplicate_rows],
            run_ends[span_indices] + width - 1 - passage_offsets,
        )
    )

    occurrences = rows["starts"].chunk(0).take(affected_rows)
    parent_indices = pc.list_parent_indices(occurrences).to_numpy()
    block_offsets = occurrences.flatten().to_numpy()
    return pa.table(
        {
            "block": rows["block"].take(affected_rows[parent_indices]),
            "start": starts[parent_indices] + block_offsets,
            "end": ends[parent_indices] + block_offsets,
        }
    )
