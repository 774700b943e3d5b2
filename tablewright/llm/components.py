"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tablewright.operators.joins import lookup_join
from tablewright.sources.tables import read_table
from tablewright.workspace import cut_lineage, scratch_path


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the (``node``, ``other``) edges to ``root``, the smallest node in its component.

    The iteration count is logarithmic in the longest path, and the edge count never increases. A node's
    neighbours are aggregated rather than collected, so high-degree nodes do not cause task skew.
    """
    edges = pairs.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = _materialize_edges(edges.filter("high > low"))
    while True:
        parents = (
            edges.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .withColumnRenamed("high", "low")
        )
        large_star = lookup_join(edges, parents, "low", "left").select(
            "high",
            coalesce("parent", "low").alias("low"),
            col("parent").isNotNull().alias("moved"),
        )
        nodes = large_star.groupBy("high").agg(
            F.min("low").alias("parent"),
            (F.max("low") > F.min("low")).alias("forks"),
            F.max("moved").alias("moved"),
        )
        nodes = cut_lineage(nodes)
        if nodes.filter("forks OR moved").isEmpty():
            return nodes.select(col("high").alias("node"), col("parent").alias("root"))
        branches = lookup_join(
            large_star, nodes.filter("forks").select("high", "parent"), "high"
        ).filter("low > parent")
        small_star = branches.select("low", "parent").distinct()
        edges = _materialize_edges(
            nodes.select("high", col("parent").alias("low")).union(small_star)
        )


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edges to at most one per node while preserving connectivity."""
    node_ids, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = node_ids[root] != node_ids
    return node_ids[is_non_root], node_ids[root[is_non_root]]


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write ``edges`` to shared scratch storage and read them back.

    A checkpoint would propagate size estimates, which multiply with every iteration.
    """
    path = scratch_path(edges.sparkSession, "links")
    edges.write.parquet(path)
    return read_table(edges.sparkSession, path, edges.schema)
