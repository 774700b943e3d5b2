"""Find substrings that repeat across a host's pages, counting over all pages regardless of host size.

A large host is split into shards. Each shard concatenates the token streams of its pages and uses a suffix array to
count the pages containing each substring. Counts are aggregated in buckets (as many per host as there are shards), and
each shard receives totals for its own substrings only. Across shards, substrings are identified by hash. Most occur on
a single page; a first pass (:mod:`~tablewright.llm.shared_slots`) filters out nearly all of those before the shuffle.
"""

import pickle
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tablewright.llm.arrays import (
    HASH_MULTIPLIERS,
    lengths_to_offsets,
    find_runs,
    expand_segments,
)
from tablewright.llm.difference_cover import first_occurrences
from tablewright.llm.markup import FURNITURE, TextBlock
from tablewright.llm.shared_slots import (
    SLOT_BITS,
    SLOTS_SCHEMA,
    encode_distinct_slots,
    decode_slots,
    find_shared_slots,
    hashes_to_slots,
)
from tablewright.llm.sorted_lists import decode_sorted_lists, encode_sorted_lists
from tablewright.llm.varints import decode_varints, encode_varints

# ``n_pages`` is optional for a single-shard host.
HOST_TYPE = "struct<name: string, n_pages: bigint, n_shards: bigint>"

# There are too many substrings for one row each, so they are packed into one row per (shard, bucket).
# ``places`` holds their indices in the shard's hash array, so the aggregated counts can omit the hashes (``names``).
_COUNTS_SCHEMA = (
    f"host {HOST_TYPE}, shard bigint, bucket bigint, places binary, counts binary"
)
_REPORTS_SCHEMA = f"{_COUNTS_SCHEMA}, names array<bigint>"
_HOST_SLOTS_SCHEMA = f"host {HOST_TYPE}, {SLOTS_SCHEMA}"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    A block is repeated if ``covered_share`` of its words lie in substrings of at least ``min_tokens`` tokens that occur
    on ``min_pages`` of the host's pages, regardless of host size. In an article body, the substrings must occur on at
    least ``template_pages`` pages and ``template_share`` of all pages. Duplicates of the page itself are not counted.
    """

    min_tokens: int = 6
    covered_share: float = 0.8
    min_pages: int = 2
    template_pages: int = 4
    template_share: float = 0.9

    def __post_init__(self):
        if self.min_tokens < 2 or self.template_pages < self.min_pages:
            raise ValueError(
                "A repeat needs two tokens or more, and the bar of the template cannot be the lower one."
            )


class HostShard:
    """The concatenated token streams of one shard of a host. A *window* is ``min_tokens`` tokens within one page."""

    def __init__(self, rows: pa.Table, config: BoilerplateConfig):
        pages = [decompress_blocks(page) for page in rows["blocks"].to_pylist()]
        self.host = rows["host"][0]
        self.number = rows["shard"][0].as_py()
        self.repeats = config
        self.n_host_pages, self.n_shards = (
            self.host["n_pages"].as_py() or len(pages),
            self.host["n_shards"].as_py(),
        )
        self.blocks = [block for page in pages for block in page]
        self.first_blocks = lengths_to_offsets([len(page) for page in pages])
        words = pc.split_pattern(
            pa.array([block.text for block in self.blocks], pa.string()), " "
        )
        encoded = words.flatten().dictionary_encode()
        self.n_words = words.value_lengths().to_numpy()
        self.tokens = np.insert(
            encoded.indices.to_numpy() + 1, lengths_to_offsets(self.n_words)[:-1], 0
        )
        self.block_starts = lengths_to_offsets(self.n_words + 1)
        self.page_starts = self.block_starts[self.first_blocks]

        page_ids, positions = expand_segments(np.diff(self.page_starts))
        self.windows = np.flatnonzero(
            positions + config.min_tokens <= np.diff(self.page_starts)[page_ids]
        )
        self.window_pages = page_ids[self.windows]
        vocabulary = ["", *encoded.dictionary.to_numpy(zero_copy_only=False)]
        token_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
            self.tokens
        ]
        window_hashes = np.zeros(len(self.windows), np.uint64)
        for offset in range(config.min_tokens):
            window_hashes = (
                window_hashes * HASH_MULTIPLIERS[0]
                + token_hashes[offset:][self.windows]
            )

        # Treat each page's full content as one more substring, so its count gives the number of copies of the page.
        is_content = np.repeat(
            np.array([block.region != FURNITURE for block in self.blocks], bool),
            self.n_words + 1,
        )
        contents = (
            token_hashes[start:end][is_content[start:end]]
            for start, end in pairwise(self.page_starts)
        )
        self.page_names = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        )
        self.names = np.concatenate((window_hashes.view(np.int64), self.page_names))

    def slots(self) -> pa.Table:
        """Return the hash slots this shard occupies, or no slots if it is the host's only shard."""
        hashes = self.names if self.n_shards > 1 else self.names[:0]
        return _add_host_column(
            self.host,
            encode_distinct_slots(self.number, hashes_to_slots(hashes, self.n_shards)),
        )

    def report(self, shared_slots: pa.Table) -> pa.Table:
        """Return local page counts, by bucket, for substrings that repeat in this shard or fall in ``shared_slots``."""
        first_positions = first_occurrences(
            self.tokens, self.page_starts, self.repeats.min_tokens
        )[self.windows]
        n_pages = self._n_pages(first_positions, self.window_pages, len(self.tokens))[
            self.windows
        ]
        _, first_pages, content_ids = np.unique(
            self.page_names, return_index=True, return_inverse=True
        )
        counts = np.concatenate(
            (n_pages, np.bincount(first_pages[content_ids], minlength=len(content_ids)))
        )
        slots = hashes_to_slots(self.names, self.n_shards)
        shared = np.sort(decode_slots(shared_slots)[1])
        candidates = np.flatnonzero(
            counts
            >= np.where(
                _lookup_indices(shared, slots) < len(shared), 1, self.repeats.min_pages
            )
        )
        shards = np.full(len(candidates), self.number)
        buckets = slots[candidates] >> SLOT_BITS
        return _add_host_column(
            self.host,
            _pack(
                shards, buckets, candidates, counts[candidates], self.names[candidates]
            ),
        )

    def covered_blocks(
        self, frequent_counts: pa.Table
    ) -> tuple[list[bool], list[bool]]:
        """Return two block masks: covered by the host's frequent substrings, and covered by its template."""
        _, indices, totals = _unpack(frequent_counts)
        order = np.argsort(self.names[indices])
        config = self.repeats
        counts = np.append(totals[order], 1)[
            _lookup_indices(self.names[indices[order]], self.names)
        ]
        n_duplicates = counts[len(self.windows) :][self.window_pages] - 1
        n_pages = counts[: len(self.windows)] - n_duplicates

        def flag_covered(min_pages: int, min_share: float = 0) -> list[bool]:
            starts = self.windows[
                n_pages
                >= np.maximum(min_pages, min_share * (self.n_host_pages - n_duplicates))
            ]
            is_covered = np.zeros(len(self.tokens), bool)
            for offset in range(config.min_tokens):
                is_covered[starts + offset] = True
            n_covered = np.diff(
                lengths_to_offsets(is_covered & (self.tokens > 0))[self.block_starts]
            )
            return (n_covered >= config.covered_share * self.n_words).tolist()

        return flag_covered(config.min_pages), flag_covered(
            config.template_pages, config.template_share
        )

    def _n_pages(self, keys: np.ndarray, page_ids: np.ndarray, size: int) -> np.ndarray:
        """Count the distinct pages for each key in ``range(size)``."""
        pairs = np.sort(keys * len(self.page_names) + page_ids)
        return np.bincount(
            pairs[find_runs(pairs)[0]] // len(self.page_names), minlength=size
        )


def compress_blocks(blocks: Sequence[TextBlock]) -> bytes:
    """Serialise and compress a page's blocks for the shuffle, more compactly than shuffle compression alone."""
    # Blocks never contain newlines, and the texts compress better without length prefixes between them.
    lines = "\n".join(block.text for block in blocks)
    metadata = list(zip(*blocks))[1:]
    return zlib.compress(pickle.dumps((lines, *metadata)), wbits=-zlib.MAX_WBITS)


def decompress_blocks(payload: bytes) -> list[TextBlock]:
    """Restore the blocks serialised by :func:`compress_blocks`."""
    lines, *metadata = pickle.loads(zlib.decompress(payload, wbits=-zlib.MAX_WBITS))
    return list(map(TextBlock, lines.split("\n"), *metadata)) if metadata else []


def frequent_substrings(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return, per shard, the indices and page counts of its substrings found on at least ``min_pages`` host pages.

    ``pages`` must have ``host`` (a :data:`HOST_TYPE`), ``shard`` and ``blocks`` (from :func:`compress_blocks`).
    """
    occupied_slots = pages.groupBy("host", "shard").applyInArrow(
        lambda rows: HostShard(rows, config).slots(), _HOST_SLOTS_SCHEMA
    )
    shared_slots = occupied_slots.groupBy("host", "bucket").applyInArrow(
        lambda rows: _add_host_column(rows["host"][0], find_shared_slots(rows)),
        _HOST_SLOTS_SCHEMA,
    )
    partial_counts = apply_to_cogrouped_shards(
        pages,
        shared_slots,
        lambda rows, slots: HostShard(rows, config).report(slots),
        _REPORTS_SCHEMA,
    )
    return partial_counts.groupBy("host", "bucket").applyInArrow(
        lambda rows: _aggregate_bucket_counts(rows, config.min_pages), _COUNTS_SCHEMA
    )


def apply_to_cogrouped_shards(
    pages: DataFrame,
    shard_results: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each shard's pages and its rows of ``shard_results``, which do not grow with host size."""
    cogrouped = pages.groupBy("host", "shard").cogroup(
        shard_results.groupBy("host", "shard")
    )
    return cogrouped.applyInArrow(lambda rows, results: func(rows, results), schema)


def _aggregate_bucket_counts(partial_counts: pa.Table, min_pages: int) -> pa.Table:
    """Sum one bucket's counts by hash and return the totals of at least ``min_pages``, keyed by source shard."""
    shards, indices, counts = _unpack(partial_counts)
    hashes = partial_counts["names"].combine_chunks().flatten().to_numpy()
    order = np.argsort(hashes)
    run_starts, n_shards = find_runs(hashes[order])
    totals = np.repeat(np.add.reduceat(counts[order], run_starts), n_shards)
    frequent = order[totals >= min_pages]
    buckets = np.full(len(frequent), partial_counts["bucket"][0].as_py())
    packed_totals = _pack(
        shards[frequent], buckets, indices[frequent], totals[totals >= min_pages]
    )
    return _add_host_column(partial_counts["host"][0], packed_totals)


def _add_host_column(host: pa.Scalar, rows: pa.Table) -> pa.Table:
    return rows.add_column(0, "host", pa.repeat(host, len(rows)))


def _pack(
    shards: np.ndarray,
    buckets: np.ndarray,
    indices: np.ndarray,
    counts: np.ndarray,
    hashes: np.ndarray | None = None,
) -> pa.Table:
    group_keys = shards << 32 | buckets
    order = np.lexsort((indices, group_keys))
    run_starts, lengths = find_runs(group_keys[order])
    columns = {"shard": shards[order[run_starts]], "bucket": buckets[order[run_starts]]}
    columns |= {
        "places": encode_sorted_lists(indices[order], run_starts),
        "counts": encode_varints(counts[order], run_starts),
    }
    if hashes is not None:
        columns["names"] = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), hashes[order]
        )
    return pa.table(columns)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, lengths = decode_sorted_lists(rows["places"])
    return (
        np.repeat(rows["shard"].to_numpy(), lengths),
        indices,
        decode_varints(rows["counts"])[0],
    )


def _lookup_indices(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, keys)
    return np.where(
        np.append(sorted_keys, 0)[indices] == keys, indices, len(sorted_keys)
    )
