"""Deduplicate repeated passages using content-defined chunking.

A Gear rolling hash picks chunk boundaries from the last few bytes, independent of their offset. An insertion therefore
changes only nearby chunks, and the rest of a copied passage still matches by chunk digest.
The two ends of a passage fall in non-matching chunks, so they are found by comparing bytes with the earlier document.
"""

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewright.llm.arrays import (
    extract_spans,
    merge_spans,
    mix64,
    find_segment_indices,
    find_runs,
    split_spans,
)
from tablewright.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, Spans

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
GEAR_BITS = 16
GEAR = mix64(np.arange(1, 257)).astype(np.uint16)

_TO_LAST_SPACE = re.compile(rb".*\s", re.DOTALL)


@dataclass(frozen=True)
class Chunking:
    """Content-defined chunking parameters. The defaults produce chunks of about 32 bytes.

    A byte whose hash has ``mask_bits`` leading zeros ends a chunk, unless another such byte occurs less than
    ``min_bytes`` before it. Oversized chunks are split every ``max_bytes``. A boundary inside a multi-byte
    character moves to the end of that character.
    """

    mask_bits: int = 4
    min_bytes: int = 12
    max_bytes: int = 256

    def __post_init__(self):
        if not (
            0 < self.mask_bits < GEAR_BITS and 4 <= self.min_bytes <= self.max_bytes
        ):
            raise ValueError(
                f"Chunking needs 0 < mask_bits < {GEAR_BITS} and 4 <= min_bytes <= max_bytes."
            )

    def cuts(self, block: Block) -> np.ndarray:
        """Return the sorted offsets of the block's document boundaries and content-defined cut points."""
        hits = np.flatnonzero(
            gear_hashes(block.data) >> (GEAR_BITS - self.mask_bits) == 0
        )
        hits = hits[
            hits - block.offsets[find_segment_indices(block.offsets, hits)]
            >= max(GEAR_BITS, self.min_bytes) - 1
        ]
        hits = hits[np.diff(hits, prepend=-self.min_bytes) >= self.min_bytes]
        return np.sort(np.concatenate((block.offsets, hits + 1)))

    def chunks(self, block: Block) -> Spans:
        """Return the start and end offsets of every chunk in the block."""
        bounds = self.cuts(block)
        starts, _, _ = split_spans(bounds[:-1], bounds[1:], self.max_bytes)
        bounds = np.sort(
            np.concatenate((block.offsets, block.between_characters(starts, 1)))
        )
        non_empty = bounds[:-1] < bounds[1:]
        return bounds[:-1][non_empty], bounds[1:][non_empty]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[byte]`` at every byte, vectorized by doubling the window on each pass."""
    hashes, window_size = GEAR[data], 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def remove_repeated_chunks(
    documents: DataFrame,
    min_run_bytes: int = 50,
    chunking: Chunking = Chunking(),
    spans_column: str | None = "removed",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove chunks whose 128-bit digest also occurs in a document with a smaller ``doc_id``.

    Each run of chunks first seen in the same document is extended byte by byte against that document, excluding
    partially matched words, and is removed if it then spans at least ``min_run_bytes``. Common phrases can match by
    chance, so shorter adjacent runs are removed only if together they span twice that length or cover a whole
    document of any length.

    Returns all rows and columns, with duplicate passages removed from ``text``. ``spans_column`` lists the removed
    (start, end) byte ranges and replaces any existing column of that name.

    Null and empty texts are unchanged. Rows with the same id, including duplicate rows, are not deduplicated against
    each other, and null ids sort last. An empty corpus returns no rows. ``block_bytes`` bounds per-task memory,
    unless a single text exceeds it, and does not affect the result.
    """
    corpus = BlockedCorpus(documents, block_bytes)
    schema = "block int, digest binary, doc_id bigint, text_hash bigint"
    digests = corpus.scan(partial(_distinct_digests, chunking), schema)
    # Each digest has at most one row per block, regardless of how many documents contain it.
    window = (
        Window.partitionBy("digest")
        .orderBy("doc_id", "text_hash")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_owner = digests.withColumns(
        {"owner": first("doc_id").over(window), "source": first("block").over(window)}
    )
    taken = (
        with_owner.filter("block != source")
        .select("block", "digest", "owner", "source")
        .repartition("block")
    )

    requests = corpus.revisit(
        taken,
        partial(_build_context_requests, chunking),
        "block int, digest binary, asker int",
    )
    schema = "block int, digest binary, before binary, after binary"
    contexts = corpus.revisit(
        requests, partial(_fetch_chunk_contexts, chunking, min_run_bytes), schema
    )
    responses = taken.unionByName(contexts, allowMissingColumns=True)
    return corpus.cut(
        responses, partial(_find_duplicate_spans, chunking, min_run_bytes), spans_column
    )


class _Chunks:
    """Chunk index for one block.

    ``digests`` holds the distinct digests, ``codes`` maps each chunk to its digest, and ``first`` maps each digest
    to its earliest chunk.
    """

    def __init__(self, chunking: Chunking, block: Block):
        self.block, (self.starts, self.ends) = block, chunking.chunks(block)
        contents = extract_spans(block.data, self.starts, self.ends)
        encoded = pa.array(
            map(xxh3_128_digest, contents), pa.binary()
        ).dictionary_encode()
        self.digests = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.documents = find_segment_indices(block.offsets, self.starts)
        self.ids = block.ids[self.documents]

        # Break ties between equal ids by text hash, so the result does not depend on block assignment.
        texts = extract_spans(block.data, block.offsets[:-1], block.offsets[1:])
        self.text_hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64).view(
            np.int64
        )[self.documents]
        order = np.lexsort((self.text_hashes, self.ids))
        self.first = order[np.unique(self.codes[order], return_index=True)[1]]

    def codes_of(self, table: pa.Table) -> np.ndarray:
        """Return the index of each row's digest in ``digests``."""
        return pc.index_in(table["digest"], self.digests).to_numpy()

    def repeated(self, taken: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of chunks duplicated from a single earlier document.

        ``taken`` lists the digests first seen in another block. Returns the first and last chunk index of each run,
        and the source block of each digest.
        """
        owners = self.ids[self.first]
        sources = np.full(len(self.first), self.block.number)
        codes = self.codes_of(taken)
        owners[codes], sources[codes] = (
            taken["owner"].to_numpy(),
            taken["source"].to_numpy(),
        )
        owners = owners[self.codes]
        heads = np.union1d(find_runs(owners)[0], find_runs(self.documents)[0])
        tails = heads + np.diff(heads, append=len(owners)) - 1
        is_duplicate = owners[heads] < self.ids[heads]
        return heads[is_duplicate], tails[is_duplicate], sources


def _distinct_digests(chunking: Chunking, block: Block) -> pa.Table:
    chunks = _Chunks(chunking, block)
    earliest = {
        "doc_id": chunks.ids[chunks.first],
        "text_hash": chunks.text_hashes[chunks.first],
    }
    return pa.table(
        {"block": np.full(len(chunks.first), block.number), "digest": chunks.digests}
        | earliest
    )


def _build_context_requests(
    chunking: Chunking, block: Block, taken: pa.Table
) -> pa.Table:
    """Build a context request, keyed by source block, for each distinct chunk that starts or ends a duplicate run."""
    chunks = _Chunks(chunking, block)
    heads, tails, sources = chunks.repeated(taken)
    codes = np.union1d(chunks.codes[heads], chunks.codes[tails])
    requester = np.full(len(codes), block.number)
    return pa.table(
        {
            "block": sources[codes],
            "digest": chunks.digests.take(codes),
            "asker": requester,
        }
    )


def _fetch_chunk_contexts(
    chunking: Chunking, min_run_bytes: int, block: Block, questions: pa.Table
) -> pa.Table:
    """Return the text before and after each chunk requested in ``questions``.

    The context extends far enough past the next cut point that a longer match would contain whole chunks and be
    detected as a run of its own.
    """
    chunks = _Chunks(chunking, block)
    cuts = chunking.cuts(block)
    requested = chunks.first[chunks.codes_of(questions)]
    padding = max(min_run_bytes, GEAR_BITS + chunking.min_bytes)
    starts = chunks.starts[requested]
    ends = chunks.ends[requested]
    doc_indices = chunks.documents[requested]
    cuts = block.between_characters(cuts, 1)
    context_starts = cuts.take(np.searchsorted(cuts, starts) - 1, mode="clip") - padding
    context_ends = (
        cuts.take(np.searchsorted(cuts, ends, "right"), mode="clip") + padding
    )
    before = extract_spans(
        block.data, np.maximum(context_starts, block.offsets[doc_indices]), starts
    )
    after = extract_spans(
        block.data, ends, np.minimum(context_ends, block.offsets[doc_indices + 1])
    )
    contexts = {
        "before": pa.array(before, pa.binary()),
        "after": pa.array(after, pa.binary()),
    }
    return pa.table(
        {"block": questions["asker"], "digest": questions["digest"]} | contexts
    )


def _find_duplicate_spans(
    chunking: Chunking, min_run_bytes: int, block: Block, answers: pa.Table
) -> Spans:
    chunks = _Chunks(chunking, block)
    has_owner = answers["owner"].is_valid()
    heads, tails, _ = chunks.repeated(answers.filter(has_owner))
    starts, ends = _extend_matches(
        chunks, heads, tails, answers.filter(pc.invert(has_owner))
    )
    order = np.argsort(starts)
    lows, highs, doc_indices = merge_spans(
        starts[order], ends[order], chunks.documents[heads[order]]
    )
    run_mask = ends - starts >= min_run_bytes
    merged_mask = highs - lows >= np.minimum(
        2 * min_run_bytes, np.diff(block.offsets)[doc_indices]
    )
    return np.concatenate((starts[run_mask], lows[merged_mask])), np.concatenate(
        (ends[run_mask], highs[merged_mask])
    )


def _extend_matches(
    chunks: _Chunks, heads: np.ndarray, tails: np.ndarray, contexts: pa.Table
) -> Spans:
    """Return the byte span of each chunk run, extended in both directions while it matches the source ``contexts``."""
    block = chunks.block
    content = chunks.block.data.tobytes()
    row_by_code = np.zeros(len(chunks.first), np.int64)
    row_by_code[chunks.codes_of(contexts)] = np.arange(len(contexts))
    before = contexts["before"].to_pylist()
    after = contexts["after"].to_pylist()
    starts = chunks.starts[heads]
    ends = chunks.ends[tails]
    doc_indices = chunks.documents[heads]
    lows = block.offsets[doc_indices]
    highs = block.offsets[doc_indices + 1]
    for run, (start, end, head, tail) in enumerate(
        zip(starts, ends, chunks.codes[heads], chunks.codes[tails])
    ):
        left = before[row_by_code[head]]
        right = after[row_by_code[tail]]
        lows[run] = start - _match_length(
            content[max(lows[run], start - len(left) - 1) : start + 1][::-1], left[::-1]
        )
        highs[run] = end + _match_length(
            content[end - 1 : min(highs[run], end + len(right) + 1)], right
        )
    return np.minimum(block.between_characters(lows, 1), starts), np.maximum(
        block.between_characters(highs, -1), ends
    )


def _match_length(text: bytes, context: bytes) -> int:
    """Return the common prefix length of ``text[1:]`` and ``context``, trimmed to a word boundary where possible.

    Both are read outward from a run. The first byte of ``text`` is the run's outermost byte.
    """
    n = min(len(text) - 1, len(context))
    n -= (
        (int.from_bytes(text[1 : n + 1]) ^ int.from_bytes(context[:n])).bit_length() + 7
    ) // 8
    ends_in_word = text[n + 1 : n + 2].strip()
    boundary_match = ends_in_word and _TO_LAST_SPACE.match(text, 0, n + 1)
    return boundary_match.end() - 1 if boundary_match else n
