"""Hyperparameter tuning by cross-validation, on examples that have a ``fold`` column."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, product
from statistics import fmean
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tablewright.ml.boosting import fit_boosted_ensembles, error_curves, is_numeric
from tablewright.ml.examples import WEIGHT
from tablewright.ml.explain import scores_by_depth
from tablewright.ml.learners import (
    BoostingConfig,
    Featurizer,
    TreeConfig,
    fit_boosted_regressor,
    fit_probability_tree,
)
from tablewright.ml.scoring import rmse_by_tree_count
from tablewright.operators.roc import auc_from_counts, class_counts
from tablewright.session import run_concurrently

N_FOLDS = 3

# Tree training runs a sequence of short jobs, so concurrent fits improve cluster utilisation.
MAX_PARALLEL_FITS = 12

Setting = TypeVar("Setting", bound=Hashable)
Score = TypeVar("Score")


def parameter_grid(base: Setting, **param_values: Iterable[object]) -> list[Setting]:
    """Return a copy of the dataclass ``base`` for every combination of the given field values."""
    return [
        replace(base, **dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


@dataclass(frozen=True)
class BoostingGrid:
    """Hyperparameter grid for gradient-boosted trees; every combination of values is a candidate config."""

    tree_counts: Sequence[int]
    depths: Sequence[int]
    step_sizes: Sequence[float]

    def settings(self, base: BoostingConfig) -> list[BoostingConfig]:
        """Return all combinations in ascending order, with the remaining fields taken from ``base``."""
        n_trees, max_depth, step_size = (
            sorted(set(axis))
            for axis in (self.tree_counts, self.depths, self.step_sizes)
        )
        return parameter_grid(
            base, n_trees=n_trees, max_depth=max_depth, step_size=step_size
        )


def cross_validate(
    examples: DataFrame,
    configs: Sequence[Setting],
    evaluate: Callable[[Setting, DataFrame, DataFrame], Score],
    n_folds: int = N_FOLDS,
    fits_at_once: int = MAX_PARALLEL_FITS,
) -> dict[Setting, list[Score | None]]:
    """Return ``evaluate(config, train_df, validation_df)`` for every config and fold.

    All configs use the same folds. A fold with an empty training set scores ``None``.
    """

    def run_trial(config: Setting, fold: int) -> Score | None:
        train_df = examples.filter(col("fold") != fold)
        return (
            None
            if train_df.isEmpty()
            else evaluate(config, train_df, examples.filter(col("fold") == fold))
        )

    trials = [
        partial(run_trial, config, fold)
        for config in configs
        for fold in range(n_folds)
    ]
    scores = run_concurrently(examples.sparkSession, trials, fits_at_once)
    return {
        config: scores[i * n_folds : (i + 1) * n_folds]
        for i, config in enumerate(configs)
    }


def mean_score(scores: Iterable[float | None]) -> float | None:
    """Return the mean of the non-null scores, or ``None`` if there are none."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None


def tree_fold_areas(
    examples: DataFrame,
    featurizer: Featurizer,
    label: str,
    trees: Sequence[TreeConfig],
    n_folds: int = N_FOLDS,
) -> dict[TreeConfig, list[float | None]]:
    """Return the validation ROC AUC of each probability tree in each fold; the featurizer is refitted per fold.

    A tree truncated to k levels equals the tree trained with depth k. Configs that differ only in depth
    therefore share one fit per fold, and one pass over its validation rows.
    """
    depths = sorted({tree.max_depth for tree in trees})
    fit_configs = {tree: replace(tree, max_depth=depths[-1]) for tree in trees}

    def compute_auc_by_depth(
        tree: TreeConfig, train_df: DataFrame, validation_df: DataFrame
    ) -> dict[int, float | None]:
        model = fit_probability_tree(train_df, featurizer, label, tree)
        encoder, tree_model = model.stages
        predictions = tree_model.transform(
            encoder.transform(validation_df), {tree_model.leafCol: "_leaf"}
        )
        leaf_counts = predictions.groupBy(col("_leaf").cast("int").alias("leaf")).agg(
            *class_counts(label, WEIGHT)
        )
        # Use a left join: an inner join would push down a not-null filter and evaluate the model twice.
        scored_df = leaf_counts.join(
            broadcast(scores_by_depth(examples.sparkSession, model, depths)),
            "leaf",
            "left",
        )
        return dict(
            auc_from_counts(scored_df.drop("leaf"), ["max_depth"])
            .select("max_depth", "auc")
            .collect()
        )

    aucs = cross_validate(
        examples,
        list(dict.fromkeys(fit_configs.values())),
        compute_auc_by_depth,
        n_folds,
    )
    return {
        tree: [(fold or {}).get(tree.max_depth) for fold in aucs[fit_configs[tree]]]
        for tree in trees
    }


def highest_mean(scores: dict[Setting, list[float | None]]) -> Setting:
    """Return the config with the highest mean score; ties go to the first."""
    means = {config: mean_score(folds) for config, folds in scores.items()}
    return max(
        means,
        key=lambda config: float("-inf") if means[config] is None else means[config],
    )


def lowest_mean(errors: dict[Setting, list[float | None]]) -> Setting:
    """Return the config with the lowest mean error; ties go to the first."""
    return highest_mean(
        {
            config: [error and -error for error in folds]
            for config, folds in errors.items()
        }
    )


def boosting_fold_errors(
    examples: DataFrame,
    featurizer: Featurizer,
    label: str,
    grid: Sequence[BoostingConfig],
    n_folds: int = N_FOLDS,
    fits_at_once: int = MAX_PARALLEL_FITS,
) -> dict[BoostingConfig, list[float | None]]:
    """Return the validation RMSE of each config in each fold.

    A boosted model truncated to k trees equals the model trained with k trees. Configs that differ only in
    tree count therefore share one fit per fold. With numeric features, the fits within a fold also share their
    passes over the data.
    """
    max_trees = max(config.n_trees for config in grid)
    fit_configs = {config: replace(config, n_trees=max_trees) for config in grid}

    configs_by_binning: dict[tuple[int, int], list[BoostingConfig]] = {}
    for trees in sorted(
        dict.fromkeys(fit_configs.values()), key=lambda trees: -trees.max_depth
    ):
        configs_by_binning.setdefault((trees.max_bins, trees.seed), []).append(trees)
    batch_size = fits_at_once if is_numeric(featurizer) else 1
    batches = [
        batch
        for configs in configs_by_binning.values()
        for batch in batched(configs, batch_size)
    ]
    parallelism = min(fits_at_once // max(map(len, batches)), len(batches) * n_folds)

    def compute_rmse_curves(
        batch: Sequence[BoostingConfig], train_df: DataFrame, validation_df: DataFrame
    ) -> list[list]:
        if not is_numeric(featurizer):
            return [
                rmse_by_tree_count(
                    validation_df,
                    fit_boosted_regressor(train_df, featurizer, label, *batch),
                )
            ]
        return error_curves(
            validation_df,
            featurizer,
            label,
            fit_boosted_ensembles(train_df, featurizer, label, batch, parallelism),
        )

    curves = {
        trees: [fold and fold[index] for fold in folds]
        for batch, folds in cross_validate(
            examples, batches, compute_rmse_curves, n_folds, parallelism
        ).items()
        for index, trees in enumerate(batch)
    }
    return {
        config: [
            curve and curve[config.n_trees - 1] for curve in curves[fit_configs[config]]
        ]
        for config in grid
    }
