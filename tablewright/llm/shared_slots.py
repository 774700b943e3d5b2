"""Find hashes that may occur in more than one shard, using about two bytes per hash.

Each hash maps to one *slot* in one bucket. Shards send their occupied slots to the buckets and get back those that
another shard also occupies. Equal hashes share a slot, so there are no false negatives; collisions only add work.
"""

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import mix64, find_runs
from tablewright.llm.sorted_lists import decode_sorted_lists, encode_sorted_lists

SLOTS_SCHEMA = "shard bigint, bucket bigint, slots binary"

SLOT_BITS = 22


def hashes_to_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a slot. The bits above :data:`SLOT_BITS` identify the slot's bucket."""
    return (mix64(hashes) % (n_buckets << SLOT_BITS)).astype(np.int64)


def encode_distinct_slots(shard: int, slots: np.ndarray) -> pa.Table:
    """Encode a shard's distinct slots as one row per bucket."""
    slots = np.sort(slots)
    run_starts, _ = find_runs(slots)
    return _encode_slots(np.full(len(run_starts), shard), slots[run_starts])


def find_shared_slots(occupied_slots: pa.Table) -> pa.Table:
    """Return the slots occupied by multiple shards, encoded once for each of those shards."""
    shards, slots = decode_slots(occupied_slots.sort_by("shard"))
    _, inverse, n_shards = np.unique(slots, return_inverse=True, return_counts=True)
    is_shared = n_shards[inverse] > 1
    return _encode_slots(shards[is_shared], slots[is_shared])


def decode_slots(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode rows into parallel arrays of shards and slots."""
    slots, lengths = decode_sorted_lists(rows["slots"])
    shards, buckets = (
        np.repeat(rows[name].to_numpy(), lengths) for name in ("shard", "bucket")
    )
    return shards, buckets << SLOT_BITS | slots


def _encode_slots(shards: np.ndarray, slots: np.ndarray) -> pa.Table:
    buckets = slots >> SLOT_BITS
    slots = slots & (1 << SLOT_BITS) - 1
    run_starts, _ = find_runs(shards << 32 | buckets)
    return pa.table(
        {
            "shard": shards[run_starts],
            "bucket": buckets[run_starts],
            "slots": encode_sorted_lists(slots, run_starts),
        }
    )
