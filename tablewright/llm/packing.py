"""Pack document pieces into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001)."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.names import column
from tablewright.workspace import cut_lineage

_SEQUENCES_PER_SHARD = 4096
_PIECES_PER_SHARD = 1 << 18


class OpenBins:
    """Tracks up to ``max_open`` partially filled sequences. Bit f of the bitset is set if a bin has f tokens free."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity, self._limit = capacity, max_open
        self._bitset = 0
        self._with_free: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin that fits it, and return the bin id and the piece's offset.

        If no bin fits, open a new one, closing the fullest bin if needed to stay within ``max_open``.
        """
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._n_open == self._limit and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_space, bin_id = self._capacity, self._n_begun
            self._n_begun += 1
        if remaining := free_space - length:
            self._with_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._n_open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._with_free[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    open_bins: int = 2048,
    lookahead: int = 4096,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that sequences have no gaps and need little padding.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. All columns are kept, except that existing output columns
    are replaced. Pieces are hash-partitioned into shards of a few thousand sequences, and each shard is streamed
    through :class:`OpenBins`. Within each batch of ``lookahead`` pieces the longest are placed first; a value of 1
    makes packing strictly online. The result does not depend on how the input is partitioned.

    Duplicate rows and rows with a null id are packed like any other. A piece whose length is null, below 1 or above
    ``capacity`` is not packed and gets nulls. Empty input returns no rows.
    """
    if min(capacity, open_bins, lookahead) < 1:
        raise ValueError("capacity, open_bins and lookahead must be positive.")
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("bigint")
    )
    n_pieces, n_tokens = pieces.agg(count("*"), F.sum(length)).first()
    n_shards = math.ceil(
        max(
            1,
            (n_tokens or 0) / capacity / _SEQUENCES_PER_SHARD,
            n_pieces / _PIECES_PER_SHARD,
        )
    )
    piece_hash = xxhash64("doc_id", "piece", "length")
    sharded = pieces.select(
        pmod(piece_hash, lit(n_shards)).alias("shard"),
        piece_hash.alias("arrival"),
        length.alias("length"),
        struct(*map(column, pieces.columns)).alias("row"),
    )
    schema = StructType.fromDDL("sequence_id bigint, offset bigint").add(
        "row", sharded.schema["row"].dataType
    )
    arrow_schema = to_arrow_schema(schema)

    def pack_shard(rows: pa.Table) -> pa.Table:
        lengths, order = rows["length"].to_numpy(), np.argsort(
            rows["arrival"].to_numpy()
        )
        order = order[lengths[order] > 0]
        order = order[np.lexsort((-lengths[order], np.arange(len(order)) // lookahead))]
        bins = OpenBins(capacity, open_bins)
        placements = np.zeros((len(lengths), 2), np.int64)
        placements[order] = np.reshape(
            [bins.place(size) for size in lengths[order].tolist()], (-1, 2)
        )
        placements[:, 0] += rows["shard"][0].as_py() << 32
        sequence_ids, offsets = (
            pa.array(values, mask=lengths == 0) for values in placements.T
        )
        return pa.table([sequence_ids, offsets, rows["row"]], arrow_schema.names).cast(
            arrow_schema
        )

    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces with binary ``ids`` into one row per sequence, with ``ids``, ``length`` and ``pieces``.

    ``pieces`` lists (offset, length, doc_id, piece) in order, so a trainer can mask attention across documents.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return sequences.agg(parts.alias("parts"), F.sum("length").alias("length")).select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
