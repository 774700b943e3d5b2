"""Tree models, fitted on the weighted rows of :mod:`tablewright.ml.examples`.

Each function returns a ``PipelineModel`` whose first stage prepares the features, so that a saved model
can score raw rows directly.
"""

from dataclasses import dataclass, replace
from itertools import count

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame

from tablewright.ml.examples import WEIGHT, pad_examples
from tablewright.ml.features import FeatureEncoder

# The maximum tree depth that Spark supports.
MAX_TREE_DEPTH = 30

# Every boosting task receives all trees built since the last checkpoint; this caps their total leaf count.
_LEAVES_BETWEEN_CHECKPOINTS = 2048

Featurizer = Estimator | Transformer


@dataclass(frozen=True)
class TreeConfig:
    """Decision tree hyperparameters. ``max_bins`` is increased if a categorical feature has more codes than bins."""

    max_depth: int = 5
    max_bins: int = 32
    seed: int = 0

    def params(self) -> dict[str, object]:
        return {
            "maxDepth": self.max_depth,
            "maxBins": self.max_bins,
            "seed": self.seed,
            "weightCol": WEIGHT,
        }


@dataclass(frozen=True)
class BoostingConfig(TreeConfig):
    """Gradient-boosted tree hyperparameters."""

    n_trees: int = 20
    step_size: float = 0.1

    def params(self) -> dict[str, object]:
        interval = min(max(_LEAVES_BETWEEN_CHECKPOINTS // 2**self.max_depth, 1), 10)
        return {
            **super().params(),
            "maxIter": self.n_trees,
            "stepSize": self.step_size,
            "checkpointInterval": interval,
        }


def fit_boosted_classifier(
    examples: DataFrame, featurizer: Featurizer, label: str, trees: BoostingConfig
) -> PipelineModel:
    """Fit a gradient-boosted tree classifier on a 0/1 label."""
    return _fit(GBTClassifier(labelCol=label), examples, featurizer, trees)


def fit_boosted_regressor(
    examples: DataFrame, featurizer: Featurizer, label: str, trees: BoostingConfig
) -> PipelineModel:
    """Fit a gradient-boosted tree regressor with squared error loss."""
    return _fit(
        GBTRegressor(labelCol=label, lossType="squared"), examples, featurizer, trees
    )


def fit_fully_grown_tree(
    examples: DataFrame, featurizer: Featurizer, label: str, seed: int
) -> PipelineModel:
    """Fit a decision tree classifier, splitting until impurity stops improving or Spark's depth limit is reached.

    Every distinct feature value gets its own bin, so the cost is quadratic in the number of examples.
    """
    n_examples = examples.count()
    # Spark picks split thresholds from a sample of maxBins squared rows, and that 32-bit square can overflow.
    n_bins = next(
        n for n in count(n_examples + 1) if n_examples <= n * n % 2**32 < 2**31
    )
    return _fit(
        DecisionTreeClassifier(labelCol=label),
        examples,
        featurizer,
        TreeConfig(MAX_TREE_DEPTH, n_bins, seed),
    )


def fit_probability_tree(
    examples: DataFrame, featurizer: Featurizer, label: str, tree: TreeConfig
) -> PipelineModel:
    """Fit a decision tree whose leaves predict the fraction of rows with label 1.

    It is trained as a regression tree. The variance of a 0/1 label is half its Gini impurity, so the split
    criterion matches a classification tree's. Spark's classifier is avoided because it merges sibling leaves
    that predict the same class, which erases most differences in risk when one class is rare.
    """
    return _fit(DecisionTreeRegressor(labelCol=label), examples, featurizer, tree)


def _fit(
    estimator: Estimator, examples: DataFrame, featurizer: Featurizer, tree: TreeConfig
) -> PipelineModel:
    encoder = (
        featurizer.fit(examples) if isinstance(featurizer, Estimator) else featurizer
    )
    # Spark's trees reject a categorical feature whose cardinality exceeds the bin count or the row count.
    max_cardinality = encoder.most_codes() if isinstance(encoder, FeatureEncoder) else 0
    estimator.setParams(
        **replace(tree, max_bins=max(tree.max_bins, max_cardinality)).params()
    )
    return Pipeline(stages=[encoder, estimator]).fit(
        pad_examples(examples, max_cardinality)
    )
