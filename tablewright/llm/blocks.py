"""Partition a corpus into bounded-size blocks and remove byte spans from its documents.

Deduplication operators pre-aggregate by block: each block emits a match once, however many of its documents
contain it, and receives one result. A passage found in a third of all documents therefore costs one row per block
and creates no hot key. Text is shuffled once, and later passes over the blocks reuse the shuffle files.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tablewright.functions.names import column
from tablewright.llm.arrays import (
    binary_array,
    byte_view,
    merge_spans,
    lengths_to_offsets,
    find_segment_indices,
)
from tablewright.llm.corpus import hash_shard_id
from tablewright.llm.memory import release_memory

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that blocks of empty documents are also bounded.
_ROW_BYTES = 64

_NULL_ID_SENTINEL = np.iinfo(np.int64).max

Spans = tuple[np.ndarray, np.ndarray]


class Block:
    """One block's documents, sorted by id (nulls last), with their text concatenated into a single buffer."""

    def __init__(self, rows: pa.Table):
        release_memory()
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
        self.data, self.offsets = byte_view(self.rows["text"])

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self.ids[find_segment_indices(self.offsets, positions)]

    def between_characters(self, positions: np.ndarray, step: int) -> np.ndarray:
        """Align ``positions`` to UTF-8 character boundaries, moving forwards (``step=1``) or backwards (``-1``)."""
        positions = positions.copy()
        for _ in range(3):
            interior = np.flatnonzero((positions > 0) & (positions < len(self.data)))
            positions[interior[self.data[positions[interior]] & 0xC0 == 0x80]] += step
        return positions

    def without(
        self, starts: np.ndarray, ends: np.ndarray, align_to_chars: bool
    ) -> pa.Table:
        """Return the documents with the given spans removed, along with the merged spans removed from each."""
        order = np.argsort(starts)
        starts, ends, doc_indices = merge_spans(
            starts[order],
            ends[order],
            find_segment_indices(self.offsets, starts[order]),
        )
        if align_to_chars:
            starts = self.between_characters(starts, 1)
            ends = self.between_characters(ends, -1)
        boundaries = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(self.data)])
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        bytes_removed = np.bincount(doc_indices, ends - starts, len(self.ids)).astype(
            np.int64
        )
        doc_offsets = self.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "text": binary_array(
                    self.data[keep_mask], np.diff(self.offsets) - bytes_removed
                ),
                "has_text": self.rows["text"].is_valid(),
                "spans": pa.ListArray.from_arrays(
                    lengths_to_offsets(
                        np.bincount(doc_indices, minlength=len(self.ids))
                    ),
                    spans,
                ),
                "others": self.rows["others"],
            }
        )


class BlockedCorpus:
    """A corpus hash-partitioned into blocks of about ``block_bytes``. Documents are never split across blocks."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        text = col("text").cast("binary")
        total_bytes = documents.agg(
            F.sum(coalesce(octet_length(text), lit(0)) + _ROW_BYTES)
        ).first()[0]
        self.n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        self._columns = documents.columns
        self._is_binary = isinstance(documents.schema["text"].dataType, BinaryType)
        self._rows = documents.select(
            hash_shard_id(self.n_blocks, "doc_id", text).alias("block"),
            col("doc_id").cast("bigint").alias("doc_id"),
            text.alias("text"),
            struct(*(column(name) for name in self._columns if name != "text")).alias(
                "others"
            ),
        )

    def scan(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the combined output."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        return self._rows.groupBy("block").applyInArrow(
            lambda rows: func(Block(rows)).cast(arrow_schema), schema
        )

    def revisit(
        self,
        matches_df: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup the corpus with ``matches_df`` on ``block`` and apply ``func`` to each block and its matches."""
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        cogrouped = self._rows.groupBy("block").cogroup(matches_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, matches: func(Block(rows), matches).cast(arrow_schema), schema
        )

    def cut(
        self,
        matches_df: DataFrame,
        find_spans: Callable[[Block, pa.Table], Spans],
        spans_column: str | None,
    ) -> DataFrame:
        """Remove the spans that ``find_spans`` returns for each block and its rows in ``matches_df``.

        Binary text is cut at exact byte offsets. For strings, characters only partly covered by a span are kept.
        """
        align_to_chars = not self._is_binary
        schema = StructType.fromDDL(
            "text binary, has_text boolean, spans array<struct<start: bigint, end: bigint>>"
        )
        cleaned_df = self.revisit(
            matches_df,
            lambda block, matches: block.without(
                *find_spans(block, matches), align_to_chars
            ),
            schema.add("others", self._rows.schema["others"].dataType),
        )
        columns = {name: col("others")[name] for name in self._columns}
        columns["text"] = when(
            col("has_text"), col("text").cast("string" if align_to_chars else "binary")
        )
        if spans_column:
            columns[spans_column] = col("spans")
        return cleaned_df.select(*(expr.alias(name) for name, expr in columns.items()))
