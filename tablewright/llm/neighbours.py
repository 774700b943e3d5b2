"""Cosine nearest-neighbour search, with one vantage-point tree per vector shard and queries processed in blocks.

Vectors are rows of ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are null or zero, contain a
null or non-finite component, or have no id are dropped. Only vectors of the same dimension are compared, and those
that share an id are deduplicated by keeping the smallest.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.corpus import hash_shard_id
from tablewright.llm.vantage_tree import Points, VantageTree, merge_neighbours
from tablewright.session import get_parallelism
from tablewright.workspace import cut_lineage

SHARD_COMPONENTS = 1 << 19
TILE_SIDE = 16

_QUERY_BLOCK_COMPONENTS = 1 << 16
_TREE_SCHEMA = "order array<bigint>, vantages array<bigint>, radii array<double>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame, shard_components: int = SHARD_COMPONENTS
) -> DataFrame:
    """Build an index with one row per shard of about ``shard_components`` components, holding its vectors and tree.

    Every valid vector is indexed. Shards are hash-partitioned by id, so duplicate embeddings do not cause skew. The
    index can be saved as Parquet and searched later.
    """
    shards, _ = _group_vectors(vectors, shard_components, "shard", "points")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                tree = VantageTree.build(_unpack_points(batch["points"][row]))
                columns = [
                    *batch[row : row + 1].columns,
                    *(pa.array([field]) for field in tree),
                ]
                yield pa.record_batch(columns, [*batch.column_names, *tree._fields])

    return cut_lineage(
        shards.mapInArrow(
            build_trees, StructType([*shards.schema, *StructType.fromDDL(_TREE_SCHEMA)])
        )
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_components: int = SHARD_COMPONENTS,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Find up to ``k`` nearest neighbours for each query, excluding the vector with the query's own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the double-precision cosine similarity of the
    original vectors; ties go to the smaller id. A ``relaxation`` of 1 is exact. Larger values prune more, and the k-th
    distance found is at most ``relaxation`` times the true one. An empty index or query set returns no rows.

    Each task processes a tile of up to ``tile_side`` shards by ``tile_side`` query blocks, so each shard or block is
    shuffled once per tile rather than once per pair. ``tile_side`` bounds task memory and does not affect the result.
    """
    if min(k, relaxation, tile_side) < 1:
        raise ValueError("k, relaxation and tile_side must be at least 1.")
    blocks, n_blocks = _group_vectors(queries, block_components, "block", "queries")
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_tasks = get_parallelism(index.sparkSession)
    grid = dict(
        zip(("shard", "block"), tile_grid(n_shards, n_blocks, tile_side, n_tasks))
    )
    tile_keys = ["width", *grid]

    def replicate_to_tiles(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(grid[replica_col] - 1)))
        )
        replicated = replicated.withColumn(
            partition_col, col(partition_col) % grid[partition_col]
        )
        return replicated.repartition(
            min(math.prod(grid.values()), n_tasks), *tile_keys
        ).groupBy(*tile_keys)

    cogrouped = replicate_to_tiles(index, "shard", "block").cogroup(
        replicate_to_tiles(blocks, "block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        lambda shards, query_blocks: _search_tile(shards, query_blocks, k, relaxation),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours also found in ``approximate``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(join_keys).join(
        approximate.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    n_exact, n_hit = joined.agg(count("*"), count("hit")).first()
    return n_hit / n_exact if n_exact else 1.0


def tile_grid(
    n_shards: int, n_blocks: int, tile_side: int, n_tasks: int
) -> tuple[int, int]:
    """Return the number of shard and block groups, using the largest allowed tiles that give every task a tile."""
    grids = (
        (math.ceil(n_shards / side), math.ceil(n_blocks / side))
        for side in range(tile_side, 1, -1)
    )
    return next(
        (grid for grid in grids if math.prod(grid) >= n_tasks), (n_shards, n_blocks)
    )


def _group_vectors(
    vectors: DataFrame, n_components: int, bucket_col: str, vectors_col: str
) -> tuple[DataFrame, int]:
    """Group valid vectors by dimension and hash bucket, sorted by id. Return the groups and the bucket count."""
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid = vectors.select(col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    valid = valid.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    n_buckets = math.ceil(
        (valid.agg(F.sum(size("embedding"))).first()[0] or 1) / n_components
    )
    deduplicated = valid.groupBy("vec_id", size("embedding").alias("width")).agg(
        F.min("embedding").alias("embedding")
    )
    members = sort_array(collect_list(struct("vec_id", "embedding")))
    return (
        deduplicated.groupBy(
            "width", hash_shard_id(n_buckets, "vec_id").alias(bucket_col)
        ).agg(members.alias(vectors_col)),
        n_buckets,
    )


def _unpack_points(group: pa.ListScalar) -> Points:
    ids, embeddings = group.values.flatten()
    return Points.of(
        ids.to_numpy(), embeddings.flatten().to_numpy().reshape(len(ids), -1)
    )


def _search_tile(
    shards: pa.Table, blocks: pa.Table, k: int, relaxation: float
) -> pa.Table:
    """Find each query's ``k`` nearest neighbours in a tile's shards, unpacking one shard and one block at a time."""
    results = []
    for block in blocks["queries"]:
        queries = _unpack_points(block)
        n_queries, n_dims = queries.vectors.shape
        batch_size = max(_QUERY_BLOCK_COMPONENTS // n_dims, 1)
        ids = np.zeros((n_queries, k), np.int64)
        scores = np.full((n_queries, k), -np.inf)
        for row in range(shards.num_rows):
            tree = VantageTree(
                *(shards[name][row].values.to_numpy() for name in VantageTree._fields)
            )
            points = _unpack_points(shards["points"][row])
            for start in range(0, n_queries, batch_size):
                batch = slice(start, start + batch_size)
                candidates = tree.search(points, queries.at(batch), k, relaxation)
                ids[batch], scores[batch] = merge_neighbours(
                    (ids[batch], scores[batch]), candidates
                )
        hits = np.nonzero(scores > -np.inf)
        results.append(
            pa.record_batch(
                [queries.ids[hits[0]], ids[hits], scores[hits]], _RESULT_SCHEMA
            )
        )
    return pa.Table.from_batches(results, _RESULT_SCHEMA)
