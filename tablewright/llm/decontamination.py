"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006).

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document span that
contains all but m of them must contain one of the m + 1 rarest, so only that prefix is joined. This excludes the
frequent shingles that would cause a join explosion. Candidates are pruned by length and position, then verified
word by word. A window shared by many items, such as an instruction, is joined and verified only once.
The corpus is scanned twice and its texts are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
)

from tablewright.llm.arrays import find_segment_indices
from tablewright.llm.corpus import (
    covered_length,
    document_key,
    filter_documents_by_key,
    text_bytes,
)
from tablewright.llm.memory import split_batches, with_memory_release
from tablewright.llm.shingles import ShingleFilter, Words
from tablewright.operators.joins import lookup_join
from tablewright.workspace import cut_lineage

_BATCH_BYTES = 1 << 20
_HIT_BATCH_SIZE = 1 << 13

_HIT_TYPE = pa.struct(
    {
        "shingle": pa.int64(),
        "place": pa.int64(),
        "lead": pa.int32(),
        "context": pa.list_(pa.binary()),
    }
)
_SCAN_SCHEMA = """key struct<doc_id: bigint, text_hash: bigint>, n_words bigint,
    hit struct<shingle: bigint, place: bigint, lead: int, context: array<binary>>"""


class Benchmark:
    """A sliding-window index of benchmark items (``item_id``, ``text``) that can be matched against any corpus.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a document span of
    the same length if the fraction of its shingles found at the same positions is at least ``min_containment``.
    A value of 1 requires an exact word match.

    Null and empty items produce no windows. Duplicate items count once. An item with a null id still matches words
    but is not listed in ``item_ids``.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = 13,
        shingle_words: int = 3,
        min_containment: float = 1.0,
    ):
        if not (1 <= shingle_words <= window_words and 0 < min_containment <= 1):
            raise ValueError(
                "Needs 1 <= shingle_words <= window_words and 0 < min_containment <= 1."
            )
        self._window_words = window_words
        self._shingle_words = shingle_words
        n_needed = ceil(
            F.size("shingles") * lit(min_containment).cast("decimal(10,9)")
        ).cast("int")
        self._windows = cut_lineage(
            _windows(items, window_words, shingle_words).withColumn(
                "n_needed", n_needed
            )
        )
        self._sizes = sorted(self._windows.agg(collect_set("size")).first()[0])

    def overlap(self, documents: DataFrame, max_share: float = 0.05) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` for each document.

        ``spans`` holds the (start, end) word offsets of the matches, and ``n_hit`` counts the words they cover. A
        document is contaminated if ``n_hit`` is positive and at least ``max_share`` of its word count.

        A null text has zero words. Each input row produces one result, even if its id is null or duplicated. Other
        columns are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
        """
        scored = self._judge(documents, max_share)
        return scored.select(
            "key.doc_id", "n_words", "n_hit", "item_ids", "spans", "contaminated"
        )

    def drop_contaminated(
        self, documents: DataFrame, max_share: float = 0.05
    ) -> DataFrame:
        """Drop the documents that :meth:`overlap` flags as contaminated, preserving all columns."""
        contaminated_keys = (
            self._judge(documents, max_share)
            .filter("contaminated")
            .select("key")
            .distinct()
        )
        return filter_documents_by_key(documents, contaminated_keys, "left_anti")

    def _judge(self, documents: DataFrame, max_share: float) -> DataFrame:
        texts = documents.select(
            document_key().alias("key"), text_bytes(F.col("text")).alias("text")
        )
        prefixes = cut_lineage(self._prefixes(texts))
        window_lengths = {
            size: self._window_words if size == self._shingle_words else size
            for size in self._sizes
        }
        scanned = cut_lineage(
            _scan_texts(texts, ShingleFilter.of(prefixes), window_lengths)
        )
        matches = cut_lineage(
            _find_window_matches(scanned.filter("hit IS NOT NULL"), prefixes)
        )
        doc_windows = matches.select("key", "window").distinct()
        items = self._windows.select("window", "item_id")
        spans = matches.select("key", struct("start", "end").alias("span"))
        by_doc = spans.unionByName(
            lookup_join(doc_windows, items, "window"), allowMissingColumns=True
        ).groupBy("key")
        by_doc = by_doc.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(collect_set("span")).alias("spans"),
        )
        result = lookup_join(
            scanned.filter("hit IS NULL").drop("hit"), by_doc, "key", "left"
        )
        result = result.withColumns(
            {name: coalesce(name, array()) for name in ("item_ids", "spans")}
        )
        result = result.withColumn("n_hit", covered_length(F.col("spans")))
        threshold = F.col("n_words") * lit(max_share).cast("decimal(10,9)")
        return result.withColumn(
            "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= threshold)
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return one row per prefix shingle of each distinct window, with its ``offset`` in the window."""
        window_cols = ["window", "words", "size", "n_needed"]
        distinct_windows = self._windows.drop("item_id").distinct()
        shingles = distinct_windows.select(
            *window_cols, posexplode("shingles").alias("offset", "shingle")
        )
        corpus_counts = _count_shingles(texts, ShingleFilter.of(shingles), self._sizes)
        counts = (
            corpus_counts.union(shingles.select("shingle", lit(1)))
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"))
        )
        by_frequency = sort_array(collect_list(struct("n", "shingle", "offset")))
        ranked = (
            lookup_join(shingles, counts, "shingle")
            .groupBy(window_cols)
            .agg(by_frequency.alias("ranked"))
        )
        return ranked.select(
            *window_cols,
            inline(F.slice("ranked", 1, F.size("ranked") - F.col("n_needed") + 1))
        )


def _windows(items: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """Return each item's distinct windows with their digest, ``words``, shingle ``size`` and shingle hashes."""

    @arrow_udf("struct<words: array<binary>, size: int, shingles: array<bigint>>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(texts)):
            words = Words(texts[i : i + 1])
            size = min(shingle_words, max(int(words.offsets[-1]), 1))
            rows.append(
                (words.between(0, words.offsets[-1]), size, words.shingles(size)[1])
            )
        fields = {
            "words": pa.list_(pa.binary()),
            "size": pa.int32(),
            "shingles": pa.list_(pa.int64()),
        }
        return pa.array(rows, pa.struct(fields))

    def window_at(start: Column) -> Column:
        shingles = F.slice("shingles", start, window_words - F.col("size") + 1)
        return struct(
            F.slice("words", start, window_words).alias("words"),
            shingles.alias("shingles"),
        )

    items = items.select(
        "item_id", shingle_texts(text_bytes(F.col("text"))).alias("item")
    ).select("item_id", "item.*")
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    windows = (
        items.select("item_id", "size", inline(transform(starts, window_at)))
        .filter("size(words) > 0")
        .distinct()
    )
    return windows.withColumn(
        "window",
        unhex(sha2(array_join(F.col("words").cast("array<string>"), " "), 256)),
    )


def _count_shingles(
    texts: DataFrame, prefilter: ShingleFilter, sizes: Sequence[int]
) -> DataFrame:
    """Return per-batch partial counts of the shingles in ``texts`` that pass the filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words = Words(batch["text"])
            for size in sizes:
                _, hashes = words.shingles(size)
                shingles, counts = np.unique(
                    hashes[prefilter.passes(hashes)], return_counts=True
                )
                yield pa.record_batch({"shingle": shingles, "n": counts})

    return texts.select("text").mapInArrow(
        with_memory_release(count_partition), "shingle bigint, n bigint"
    )


def _scan_texts(
    texts: DataFrame, prefilter: ShingleFilter, window_lengths: dict[int, int]
) -> DataFrame:
    """Emit one row per text with a null ``hit``, plus one row per shingle that passes the filter.

    Each hit includes the context words that a window containing it could cover. Hits are emitted in small batches,
    regardless of how many a text has.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            words = Words(batch["text"])
            word_counts = pa.record_batch(
                {"key": batch["key"], "n_words": np.diff(words.offsets)}
            )
            yield word_counts.append_column("hit", pa.nulls(batch.num_rows, _HIT_TYPE))
            for size, max_len in window_lengths.items():
                for rows, hits in _iter_hit_batches(words, prefilter, size, max_len):
                    yield word_counts.take(rows).append_column("hit", hits)

    return texts.mapInArrow(with_memory_release(scan_partition), _SCAN_SCHEMA)


def _iter_hit_batches(
    words: Words, prefilter: ShingleFilter, size: int, max_len: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (row indices, hits) batches for the shingles of the given ``size`` that pass the filter."""
    positions, hashes = words.shingles(size)
    hit_indices = np.flatnonzero(prefilter.passes(hashes))
    for batch_start in range(0, len(hit_indices), _HIT_BATCH_SIZE):
        batch_indices = hit_indices[batch_start : batch_start + _HIT_BATCH_SIZE]
        pos = positions[batch_indices]
        rows = find_segment_indices(words.offsets, pos)
        doc_starts = words.offsets[rows]
        starts = np.maximum(pos + size - max_len, doc_starts)
        ends = np.minimum(pos + max_len, words.offsets[rows + 1])
        contexts = list(map(words.between, starts.tolist(), ends.tolist()))
        cols = zip(
            (hashes[batch_indices], pos - doc_starts, pos - starts, contexts), _HIT_TYPE
        )
        yield rows, pa.StructArray.from_arrays(
            [pa.array(col, field.type) for col, field in cols], fields=list(_HIT_TYPE)
        )


def _find_window_matches(hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``key``, ``window``, ``start`` and ``end`` for every verified window match."""
    length = F.size("words")
    start = F.col("place") - F.col("offset")
    candidates = lookup_join(
        hits.select("key", "n_words", "hit.*"), prefixes, "shingle"
    )
    is_long_enough = F.col("n_words") >= length
    context_offset = F.col("lead") - F.col("offset")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("context"))

    def is_match(pos: Column) -> Column:
        return F.slice("words", pos, "size") == F.slice(
            "context", greatest(context_offset, lit(0)) + pos, "size"
        )

    n_matched = F.size(F.filter(sequence(lit(1), length - F.col("size") + 1), is_match))
    verified = candidates.filter(
        is_long_enough & in_bounds & (n_matched >= F.col("n_needed"))
    )
    return verified.select(
        "key", "window", start.alias("start"), (start + length).alias("end")
    )
