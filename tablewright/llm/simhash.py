"""Near-duplicate document detection using SimHash fingerprints joined on deletion variants.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs in at most one
bit. Masking that bit with a wildcard makes the segments equal, so an equi-join finds the candidates.

No step is quadratic in the size of a duplicate group. Identical fingerprints are linked once. Variants are built from
*distinct* segment values, so at most two share a variant. Fingerprints with the same value are grouped into sorted
tiles, which are compared only if their constant bits allow a match, and each task emits a spanning forest of its edges.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from tablewright.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    expand_segments,
)
from tablewright.llm.components import connected_components, spanning_forest_edges
from tablewright.llm.corpus import document_key, filter_documents_by_key, text_bytes
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import add_row_numbers
from tablewright.workspace import cut_lineage

BITS = 64
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_COMPARISON_BATCH_SIZE = 1 << 19


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a bigint. A bit is set if it is set in over half the shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle counts as one shingle;
    a null text or one without words has fingerprint zero.
    """

    def compute_simhash(content: bytes) -> bytes:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes()

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(content.as_py()) for content in texts), "<i8"
            )
        )

    return simhash(text_bytes(text))


def cluster_near_duplicates(
    documents: DataFrame, max_distance: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the cluster) for each document.

    Fingerprints within Hamming distance ``max_distance`` are connected; null and empty texts get no special handling.
    Duplicate rows are preserved, and texts that share an id belong to one cluster. A row with a null id has no edges
    and no cluster. Other columns are ignored, and an empty corpus returns no rows.
    """
    return _assign_clusters(documents, max_distance, shingle_words).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, max_distance: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`cluster_near_duplicates` cluster, with all its columns.

    Rows with a null id belong to no cluster and are always kept.
    """
    clusters = _assign_clusters(documents, max_distance, shingle_words).filter(
        "component_id IS NOT NULL"
    )
    has_min_id = col("key.doc_id") == col("component_id")
    tied_clusters = (
        clusters.filter(has_min_id)
        .groupBy("component_id")
        .count()
        .filter("count > 1")
        .select("component_id")
    )
    if tied_clusters.isEmpty():
        return filter_documents_by_key(
            documents, clusters.filter(~has_min_id), "left_anti"
        )
    tied_rows = lookup_join(
        clusters.filter(has_min_id), tied_clusters, "component_id", "left_semi"
    )
    untied_documents = filter_documents_by_key(
        documents, clusters.filter(~has_min_id).unionByName(tied_rows), "left_anti"
    )
    tiebreak_keys = tied_rows.groupBy("component_id").agg(F.min("key").alias("key"))
    return untied_documents.union(
        filter_documents_by_key(documents, tiebreak_keys, "left_semi").dropDuplicates(
            ["doc_id"]
        )
    )


def build_similarity_edges(
    nodes: DataFrame, max_distance: int = 3, tile_size: int = 256
) -> DataFrame:
    """Build edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` has the bigint columns ``node`` and ``fingerprint``. ``tile_size`` does not affect connectivity.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}.")
    n_segments = max_distance // 2 + 1
    bounds = [BITS * segment // n_segments for segment in range(n_segments + 1)]
    tiles = cut_lineage(_build_tiles(nodes, bounds, tile_size))

    def select_tile_summaries(side: str) -> DataFrame:
        summary = struct(
            struct("segment", "value", "tile").alias("id"),
            "ones",
            "zeros",
            size("members").alias("n"),
        )
        return tiles.select(
            "segment", col("value").alias(f"{side}_value"), summary.alias(side)
        )

    def select_tile_members(side: str) -> DataFrame:
        return tiles.select(
            struct("segment", "value", "tile").alias(side),
            col("members").alias(f"{side}_members"),
        )

    value_pairs = _neighbouring_segment_values(
        tiles.select("segment", "value").distinct(), bounds
    )
    tile_pairs = value_pairs.join(
        select_tile_summaries("a"), ["segment", "a_value"]
    ).join(select_tile_summaries("b"), ["segment", "b_value"])
    tile_pairs = tile_pairs.filter(
        "a_value != b_value OR a.id.tile < b.id.tile OR (a.id.tile = b.id.tile AND a.n > 1)"
    )
    tile_pairs = tile_pairs.filter(
        expr("bit_count((a.ones & b.zeros) | (a.zeros & b.ones))") <= max_distance
    )
    candidates = (
        tile_pairs.selectExpr("a.id AS a", "b.id AS b")
        .join(select_tile_members("a"), "a")
        .join(select_tile_members("b"), "b")
    )
    return candidates.select("a_members", "b_members").mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, max_distance),
        "node bigint, other bigint",
    )


def _assign_clusters(
    documents: DataFrame, max_distance: int, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprints = documents.select(
        document_key(), fingerprint(col("text"), shingle_words)
    ).toDF("key", "fingerprint")
    fingerprints = cut_lineage(fingerprints).withColumn("node", col("key.doc_id"))
    nodes = fingerprints.filter("node IS NOT NULL").select("node", "fingerprint")
    representatives = cut_lineage(
        nodes.groupBy("fingerprint").agg(
            F.min("node").alias("node"), count("*").alias("n")
        )
    )
    exact_matches = lookup_join(
        nodes,
        representatives.filter("n > 1").select(
            "fingerprint", col("node").alias("other")
        ),
        "fingerprint",
    )
    edges = build_similarity_edges(representatives, max_distance).union(
        exact_matches.select("node", "other")
    )
    clustered = lookup_join(fingerprints, connected_components(edges), "node", "left")
    return clustered.select(
        "key", "fingerprint", coalesce("root", "node").alias("component_id")
    )


def _build_tiles(nodes: DataFrame, bounds: list[int], tile_size: int) -> DataFrame:
    """Group nodes into tiles by segment value, with masks of the bits that are always one or always zero in a tile."""
    masks = [
        int(np.uint64((1 << end) - (1 << start)).astype(np.int64))
        for start, end in pairwise(bounds)
    ]
    values = array(*(col("fingerprint").bitwiseAND(lit(mask)) for mask in masks))
    segments = nodes.select(
        "node", "fingerprint", posexplode(values).alias("segment", "value")
    )
    numbered = add_row_numbers(
        segments, ["segment", "value", "fingerprint", "node"], "place", start=0
    )
    return numbered.groupBy(
        "segment", "value", floor(col("place") / tile_size).alias("tile")
    ).agg(
        collect_list(struct("node", "fingerprint")).alias("members"),
        bit_and("fingerprint").alias("ones"),
        bitwise_not(bit_or("fingerprint")).alias("zeros"),
    )


def _neighbouring_segment_values(values: DataFrame, bounds: list[int]) -> DataFrame:
    """Pair each segment value with itself and with every value that differs only by one extra set bit."""
    bit_positions = sequence(
        get(lit(bounds), "segment"), get(lit(bounds), col("segment") + 1) - 1
    )
    variants = values.withColumn("wildcard", explode(bit_positions)).selectExpr(
        "segment",
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) AS bit",
    )
    join_keys = ["segment", "wildcard", "variant"]
    matches = (
        variants.filter("bit = 0")
        .select(join_keys)
        .join(variants.filter("bit = 1").select(join_keys), join_keys)
    )
    neighbours = matches.selectExpr(
        "segment", "variant AS a_value", "variant | shiftleft(1L, wildcard) AS b_value"
    )
    return neighbours.union(values.select("segment", "value", "value"))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (a_sizes, a_nodes, a_fingerprints), (b_sizes, b_nodes, b_fingerprints) = map(
            _unpack_tiles, batch.columns
        )
        a_starts = lengths_to_offsets(a_sizes)
        b_starts = lengths_to_offsets(b_sizes)
        for batch_slice in iter_batch_slices(a_sizes * b_sizes, _COMPARISON_BATCH_SIZE):
            pair_indices, positions = expand_segments(
                a_sizes[batch_slice] * b_sizes[batch_slice]
            )
            a, b = np.divmod(positions, b_sizes[batch_slice][pair_indices])
            a = a + a_starts[batch_slice][pair_indices]
            b = b + b_starts[batch_slice][pair_indices]
            is_match = (
                np.bitwise_count(a_fingerprints[a] ^ b_fingerprints[b]) <= max_distance
            )
            yield pa.record_batch(
                list(spanning_forest_edges(a_nodes[a[is_match]], b_nodes[b[is_match]])),
                ["node", "other"],
            )


def _unpack_tiles(tiles: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nodes, fingerprints = (field.to_numpy() for field in tiles.flatten().flatten())
    return (
        tiles.value_lengths().to_numpy().astype(np.int64),
        nodes,
        fingerprints.view(np.uint64),
    )
