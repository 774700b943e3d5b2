"""Feature importances and decision rules of fitted tree models. Output size scales with the model, not the data."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession

from tablewright.ml.features import FeatureEncoder
from tablewright.sources.tables import create_local_dataframe
from tablewright.workspace import scratch_path


class Node(NamedTuple):
    """A regression tree node. The root has id 1, and node k has children 2k and 2k + 1.

    A row goes left if its feature value is at most ``threshold`` (numeric) or in ``left_categories`` (categorical).
    ``leaf_value`` is scaled by the tree's weight. ``n_rows`` and ``target_sum`` summarize the node's training rows.
    """

    tree_no: int
    node_id: int
    n_rows: int
    target_sum: float
    feature: str | None = None
    threshold: float | None = None
    left_categories: list[str | None] | None = None
    leaf_value: float | None = None


_NODE_SCHEMA = (
    "tree_no int, node_id int, n_rows bigint, target_sum double,"
    " feature string, threshold double, left_categories array<string>, leaf_value double"
)


def feature_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each ``feature`` with its ``kind``, share of total impurity reduction and rank, most important first."""
    encoder, tree_model = model.stages
    importances = sorted(
        zip(
            encoder.features(),
            tree_model.featureImportances.toArray().tolist(),
            strict=True,
        ),
        key=lambda entry: (-entry[1], entry[0].name),
    )
    rows = [
        (*feature, weight, rank)
        for rank, (feature, weight) in enumerate(importances, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, kind string, weight double, weight_rank int"
    )


def tree_nodes(spark: SparkSession, model: PipelineModel) -> list[Node]:
    """Return all nodes of a regression tree or boosted ensemble in preorder."""
    encoder, tree_model = model.stages
    saved_trees = enumerate(_read_saved_trees(spark, tree_model), start=1)
    return [
        node
        for tree_no, (weight, rows) in saved_trees
        for node in _traverse_tree(rows, tree_no, weight, encoder)
    ]


def scores_by_depth(
    spark: SparkSession, model: PipelineModel, depths: Sequence[int]
) -> DataFrame:
    """Return the ``score`` for the rows in each ``leaf`` if the regression tree were truncated at ``max_depth``.

    Leaves are numbered left to right, matching the model's leaf column.
    """
    ((_, rows),) = _read_saved_trees(spark, model.stages[1])

    def iter_path_predictions(
        row: Row, ancestor_predictions: list[float]
    ) -> Iterator[list[float]]:
        if row.leftChild < 0:
            yield [*ancestor_predictions, row.prediction]
        else:
            for child in (row.leftChild, row.rightChild):
                yield from iter_path_predictions(
                    rows[child], [*ancestor_predictions, row.prediction]
                )

    leaf_paths = enumerate(iter_path_predictions(rows[0], []))
    scores = [
        (leaf, depth, path[: depth + 1][-1])
        for leaf, path in leaf_paths
        for depth in depths
    ]
    return create_local_dataframe(
        spark, scores, "leaf int, max_depth int, score double"
    )


def node_table(spark: SparkSession, nodes: Iterable[Node]) -> DataFrame:
    """Convert ``nodes`` to a DataFrame with the fields of :class:`Node`."""
    return create_local_dataframe(spark, nodes, _NODE_SCHEMA)


def describe_trees(nodes: Iterable[Node]) -> str:
    """Format the output of :func:`tree_nodes` as indented decision rules."""
    lines = []
    for node in nodes:
        if node.feature is None:
            rule = f"predict {node.leaf_value!r}"
        elif node.left_categories is None:
            rule = f"if {node.feature} <= {node.threshold!r}"
        else:
            rule = f"if {node.feature} in {node.left_categories!r}"
        prefix = (
            f"tree {node.tree_no}:"
            if node.node_id == 1
            else "else" if node.node_id % 2 else "then"
        )
        lines.append(f"{'  ' * (node.node_id.bit_length() - 1)}{prefix} {rule}")
    return "\n".join(lines)


def _read_saved_trees(
    spark: SparkSession, tree_model: Model
) -> list[tuple[float, dict[int, Row]]]:
    """Return each tree's weight and its nodes keyed by id.

    Spark only exposes the nodes as a table in a saved model, so the model is first saved to the shared folder.
    """
    model_path = scratch_path(spark, "trees")
    tree_model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data")
    is_ensemble = "treeID" in nodes_df.columns
    nodes_df = (
        nodes_df.select("treeID", "nodeData.*")
        if is_ensemble
        else nodes_df.selectExpr("0 AS treeID", "*")
    )
    weights = tree_model.treeWeights if is_ensemble else [1.0]

    nodes_by_tree: list[dict[int, Row]] = [{} for _ in weights]
    for row in nodes_df.collect():
        nodes_by_tree[row.treeID][row.id] = row
    return list(zip(weights, nodes_by_tree))


def _traverse_tree(
    rows: dict[int, Row], tree_no: int, weight: float, encoder: FeatureEncoder
) -> Iterator[Node]:
    features = encoder.features()
    categories = encoder.category_lists()
    stack = [(1, rows[0])]
    while stack:
        node_id, row = stack.pop()
        node = Node(
            tree_no,
            node_id,
            n_rows=int(row.impurityStats[0]),
            target_sum=row.impurityStats[1],
        )
        if row.leftChild < 0:
            yield node._replace(leaf_value=row.prediction * weight)
            continue
        name, kind = features[row.split.featureIndex]
        left = rows[row.leftChild]
        right = rows[row.rightChild]
        if kind == "numeric":
            yield node._replace(
                feature=name, threshold=row.split.leftCategoriesOrThreshold[0]
            )
        else:
            left_codes, values = (
                set(row.split.leftCategoriesOrThreshold),
                categories[name],
            )
            # Unseen categories cannot be listed, so always show their branch on the right.
            is_swapped = len(values) in left_codes
            if is_swapped:
                left, right = right, left
            left_categories = [
                value
                for code, value in enumerate(values)
                if (code in left_codes) != is_swapped
            ]
            yield node._replace(feature=name, left_categories=left_categories)
        stack += [(2 * node_id + 1, right), (2 * node_id, left)]
