"""Gradient-boosted regression trees over numeric features, training several configs in shared passes over the data.

Trees only use binned features, so examples with identical bins are aggregated into one *cell* with their total weight
and mean label. Under squared error this changes no split or leaf value. Cells are cached on the executors, and one
Spark job grows the next level of the current tree for every config. The models match those of ``GBTRegressor``.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from tablewright.functions.hashing import RANDOM_HASH_BITS, seeded_hash
from tablewright.functions.names import column
from tablewright.ml.blocks import BLOCK_ROWS, BLOCK_STORAGE_LEVEL, to_block_rdd, total
from tablewright.ml.examples import WEIGHT, EmptyTrainingSetError
from tablewright.ml.features import FEATURES, FeatureEncoder
from tablewright.ml.histograms import (
    GrowingTree,
    Routes,
    route_to_leaves,
    residual_sums,
    variance,
)
from tablewright.ml.learners import BoostingConfig, Featurizer
from tablewright.ml.store import assemble_stage, build_stage_metadata
from tablewright.sources.tables import create_local_dataframe
from tablewright.workspace import get_shared_folder

# Sample size for computing bin edges, as in Spark's trees. Training still uses all examples.
_BIN_EDGE_SAMPLE_SIZE = 10_000

_MAX_EXAMPLES_PER_TASK = 2_000_000
_BINS_PER_PASS = 1 << 19
_TREES_BETWEEN_CHECKPOINTS = 15

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

BinEdges = list[np.ndarray]

# A tree's routing arrays and each node's contribution to the prediction.
Step = tuple[Routes, np.ndarray]


class Ensemble(NamedTuple):
    """The trees fitted for one config, with the bin edges of each feature."""

    setting: BoostingConfig
    edges: BinEdges
    trees: list[GrowingTree]

    def weight(self, tree_idx: int) -> float:
        return float(self.setting.step_size) if tree_idx else 1.0

    def step(self, tree_idx: int) -> Step:
        return self.trees[tree_idx].routes(), self.trees[
            tree_idx
        ].values() * self.weight(tree_idx)


def is_numeric(featurizer: Featurizer) -> bool:
    """Return whether all features are plain numeric columns, as this module requires."""
    return isinstance(featurizer, FeatureEncoder) and not featurizer.category_lists()


def fit_boosted_ensembles(
    examples: DataFrame,
    encoder: FeatureEncoder,
    label: str,
    settings: Sequence[BoostingConfig],
    concurrency: int = 1,
) -> list[Ensemble]:
    """Fit one ensemble per config. ``concurrency`` is the number of concurrent calls sharing the cluster."""
    if (
        not is_numeric(encoder)
        or len({(config.max_bins, config.seed) for config in settings}) != 1
    ):
        raise ValueError(
            "Settings that are boosted together need numeric features, and the same bins and seed."
        )
    spark = examples.sparkSession
    numeric_df = _select_numeric_features(examples, encoder, label)
    n_examples, n_finite_labels = numeric_df.agg(
        count("*"), count_if(F.abs("label") < math.inf)
    ).first()
    if n_examples == 0:
        raise EmptyTrainingSetError(EmptyTrainingSetError.__doc__)
    if n_finite_labels < n_examples:
        raise ValueError("Every label must be finite.")
    edges = _compute_bin_edges(numeric_df, n_examples, settings[0])
    if n_examples > BLOCK_ROWS:
        cores = math.ceil(spark.sparkContext.defaultParallelism / concurrency)
        n_waves = math.ceil(n_examples / _MAX_EXAMPLES_PER_TASK / cores)
        numeric_df = aggregate_by_bins(
            numeric_df, edges, min(cores * n_waves, math.ceil(n_examples / BLOCK_ROWS))
        )

    ensembles = [Ensemble(config, edges, []) for config in settings]
    shape = (len(edges), max(map(len, edges)) + 1)
    initial_predictions = [0.0] * len(settings)
    get_shared_folder(spark)
    cached_rdds = [
        to_block_rdd(
            numeric_df,
            lambda table: (*_bin_features(edges, table), initial_predictions),
        ).persist(BLOCK_STORAGE_LEVEL)
    ]
    try:
        for tree_idx in range(max(config.n_trees for config in settings)):
            active_ids = [
                model_id
                for model_id, config in enumerate(settings)
                if tree_idx < config.n_trees
            ]
            if tree_idx:
                steps = {
                    model_id: ensembles[model_id].step(tree_idx - 1)
                    for model_id in active_ids
                }
                cached_rdds.append(
                    cached_rdds[0]
                    .map(partial(_apply_boosting_steps, steps))
                    .persist(BLOCK_STORAGE_LEVEL)
                )
                if tree_idx % _TREES_BETWEEN_CHECKPOINTS == 0:
                    cached_rdds[-1].checkpoint()
            trees = {
                model_id: GrowingTree(settings[model_id].max_depth, shape[1])
                for model_id in active_ids
            }
            # The first tree fits the labels; later trees fit the negative gradient of the squared error.
            _grow_trees(trees, cached_rdds[-1], shape, factor=2.0 if tree_idx else 1.0)
            for model_id, tree in trees.items():
                ensembles[model_id].trees.append(tree)
            if tree_idx:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return ensembles


def error_curves(
    examples: DataFrame,
    encoder: FeatureEncoder,
    label: str,
    ensembles: Sequence[Ensemble],
) -> list[list[float | None]]:
    """Return the RMSE after each boosting iteration for the ensembles from one :func:`fit_boosted_ensembles` call."""
    edges = ensembles[0].edges
    model_steps = [
        [*map(ensemble.step, range(len(ensemble.trees)))] for ensemble in ensembles
    ]
    if examples.isEmpty():
        return [[None] * len(steps) for steps in model_steps]

    def sum_squared_errors(block: tuple) -> np.ndarray:
        bins, weights, labels = block
        sums = [weights.sum()]
        for steps in model_steps:
            residuals = labels.copy()
            for routes, values in steps:
                residuals -= values[route_to_leaves(routes, bins)]
                sums.append((weights * residuals * residuals).sum())
        return np.array(sums)

    sums = total(
        to_block_rdd(
            _select_numeric_features(examples, encoder, label),
            partial(_bin_features, edges),
        ).map(sum_squared_errors)
    )
    rmse_values = iter(np.sqrt(sums[1:] / sums[0]).tolist())
    return [[next(rmse_values) for _ in steps] for steps in model_steps]


def fit_on_cells(
    examples: DataFrame, encoder: FeatureEncoder, label: str, trees: BoostingConfig
) -> PipelineModel:
    """Fit a single config and return a pipeline of the encoder and a standard ``GBTRegressionModel``."""
    spark, (ensemble,) = examples.sparkSession, fit_boosted_ensembles(
        examples, encoder, label, [trees]
    )
    params = {
        **trees.params(),
        "stepSize": float(trees.step_size),
        "labelCol": label,
        "impurity": "variance",
    }
    tree_params = {
        name: params[name]
        for name in ("maxDepth", "maxBins", "seed", "labelCol", "impurity")
    }
    tree_metadata = [
        (
            tree_idx,
            build_stage_metadata(spark, DecisionTreeRegressionModel, tree_params),
            ensemble.weight(tree_idx),
        )
        for tree_idx in range(trees.n_trees)
    ]
    nodes = spark.sparkContext.parallelize(
        enumerate(tree.nodes for tree in ensemble.trees)
    )
    tables = {
        "treesMetadata": create_local_dataframe(
            spark, tree_metadata, "treeID int, metadata string, weights double"
        ),
        "data": spark.createDataFrame(
            nodes.flatMapValues(partial(_to_saved_nodes, ensemble.edges)),
            _SAVED_NODE_SCHEMA,
        ),
    }
    model_metadata = {"numFeatures": len(ensemble.edges), "numTrees": trees.n_trees}
    return PipelineModel(
        [
            encoder,
            assemble_stage(spark, GBTRegressionModel, params, tables, **model_metadata),
        ]
    )


def aggregate_by_bins(numbers: DataFrame, edges: BinEdges, n_tasks: int) -> DataFrame:
    """Aggregate to one row per bin combination. ``numbers`` must have the features, then ``weight`` and ``label``."""
    feature_cols = numbers.columns[:-2]
    upper_bounds = [np.append(feature_edges, np.inf) for feature_edges in edges]

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, weights, labels = _bin_features(edges, batch)
            yield pa.record_batch(
                [*map(np.take, upper_bounds, bins), weights, labels], batch.schema.names
            )

    mean_label = F.sum(col("weight") * col("label")) / F.sum("weight")
    quantized_df = numbers.mapInArrow(
        quantize_batches, ", ".join(f"{name} double" for name in numbers.columns)
    )
    aggregated_df = quantized_df.groupBy(*feature_cols).agg(
        F.sum("weight").alias("weight"), mean_label.alias("label")
    )
    return aggregated_df.repartition(n_tasks, *feature_cols).sortWithinPartitions(
        xxhash64(*feature_cols), *feature_cols
    )


def _select_numeric_features(
    examples: DataFrame, encoder: FeatureEncoder, label: str
) -> DataFrame:
    weight_and_label = [
        column(WEIGHT).cast("double").alias("weight"),
        column(label).cast("double").alias("label"),
    ]
    features = [col(FEATURES)[i].alias(f"x{i}") for i in range(len(encoder.features()))]
    return examples.select(encoder.as_array(examples), *weight_and_label).select(
        *features, "weight", "label"
    )


def _compute_bin_edges(
    numbers: DataFrame, n_examples: int, trees: BoostingConfig
) -> BinEdges:
    sample_size = min(max(_BIN_EDGE_SAMPLE_SIZE, trees.max_bins**2), n_examples)
    is_sampled = (
        seeded_hash(numbers.columns, trees.seed, "bins")
        <= (sample_size << RANDOM_HASH_BITS) // n_examples - 1
    )
    *features, weights, _ = np.array(numbers.filter(is_sampled).collect()).T
    return [
        _weighted_quantile_edges(feature, weights, trees.max_bins)
        for feature in features
    ]


def _weighted_quantile_edges(
    feature: np.ndarray, weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints between adjacent values that split the feature into bins of roughly equal weight."""
    values, inverse = np.unique(feature, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    edge_indices = []
    target = stride = cumulative_weights[-1] / n_bins
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def _bin_features(
    edges: BinEdges, numbers: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    *features, weights, labels = (values.to_numpy() for values in numbers.columns)
    bins = np.array(
        [*map(np.searchsorted, edges, features)],
        np.min_scalar_type(max(map(len, edges))),
    )
    return bins, weights, labels


def _apply_boosting_steps(steps: dict[int, Step], block: tuple) -> tuple:
    bins, weights, labels, predictions = block
    updated = {
        model_id: predictions[model_id] + values[route_to_leaves(routes, bins)]
        for model_id, (routes, values) in steps.items()
    }
    return bins, weights, labels, updated


def _grow_trees(
    trees: dict[int, GrowingTree], blocks: RDD, shape: tuple[int, int], factor: float
) -> None:
    while pending := {
        model_id: leaves
        for model_id, tree in trees.items()
        if len(leaves := tree.open_leaves())
    }:
        n_leaves = math.ceil(_BINS_PER_PASS / math.prod(shape) / len(pending))
        requests = {
            model_id: (trees[model_id].routes(), leaves[:n_leaves])
            for model_id, leaves in pending.items()
        }
        histograms = total(
            blocks.mapPartitions(partial(residual_sums, requests, shape, factor))
        )
        for model_id, (_, leaves) in requests.items():
            tree_histograms, histograms = np.split(histograms, [len(leaves)], axis=2)
            trees[model_id].split(leaves, tree_histograms)


def _to_saved_nodes(edges: BinEdges, nodes: np.ndarray) -> Iterator[tuple]:
    impurities = variance(nodes["sums"].T).tolist()
    for node_id, (feature, last_bin, left, _, gain, stats) in enumerate(nodes.tolist()):
        node = (
            node_id,
            float(stats[1] / stats[0]),
            impurities[node_id],
            stats.tolist(),
            int(stats[0]),
        )
        if left == node_id:
            yield *node, -1.0, -1, -1, (-1, [], -1)
        else:
            yield *node, gain, left, left + 1, (
                feature,
                [float(edges[feature][last_bin])],
                -1,
            )
