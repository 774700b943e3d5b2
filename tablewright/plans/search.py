"""Hyperparameter search for the churn and remaining useful life (RUL) models, using group k-fold cross-validation.

Rows from the same subscriber or engine are correlated, so row-level folds would leak data and favour deep trees.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.boosting import fit_on_cells
from tablewright.ml.examples import (
    WEIGHT,
    EmptyTrainingSetError,
    build_training_examples,
)
from tablewright.ml.explain import feature_weights
from tablewright.ml.features import FeatureEncoder
from tablewright.ml.learners import Featurizer, TreeConfig, fit_probability_tree
from tablewright.ml.store import save_model
from tablewright.ml.tuning import (
    BoostingGrid,
    boosting_fold_errors,
    highest_mean,
    lowest_mean,
    mean_score,
    tree_fold_areas,
)
from tablewright.operators.roc import is_labelled
from tablewright.operators.splitting import assign_group_folds
from tablewright.plans.churn import extracts
from tablewright.plans.churn.model import churn_indexer, depth_grid
from tablewright.plans.engines import logs
from tablewright.plans.engines.model import RUL_GBT_PARAMS, training_readings
from tablewright.plans.results import JobResult, collect_records, log_and_build_result
from tablewright.session import run_concurrently
from tablewright.sources.tables import create_local_dataframe, read_table
from tablewright.workspace import cut_lineage

SEARCH_GRID = BoostingGrid(tree_counts=(10,), depths=(2, 5, 10), step_sizes=(0.1,))
SEARCH_FOLDS = 4

_SCORE_SCHEMA = """model string, max_depth int, n_trees int, step_size double,
    fold int, n_rows bigint, score double, is_best boolean"""


class _SearchSpec(NamedTuple):
    """Training data, candidate configurations and the scoring, selection and fit functions for one model type."""

    rows: DataFrame
    entity: str
    label: str
    featurizer: Featurizer
    settings: Sequence[TreeConfig]
    fold_scores: Callable[..., dict]
    choose: Callable[[dict], TreeConfig]
    fit: Callable[..., PipelineModel]


def search_settings(
    spark: SparkSession,
    kind: str,
    source: str,
    grid: BoostingGrid = SEARCH_GRID,
    n_folds: int = SEARCH_FOLDS,
    model: str | None = None,
) -> JobResult:
    """Run a cross-validated grid search for the churn or RUL model, with folds grouped by subscriber or engine.

    The result contains one score per configuration and fold: ROC AUC for ``churn``, which uses only the grid's
    depths, or RMSE for ``rul``. The best configuration is refitted on all rows, reported, and saved if ``model``
    is given. If there are no valid rows, all scores are null and no model is fitted.
    """
    spec_builders = {"churn": _build_churn_search_spec, "rul": _build_rul_search_spec}
    if kind not in spec_builders:
        raise ValueError(
            f"The kind of model is one of {', '.join(spec_builders)}, not {kind!r}."
        )
    spec = spec_builders[kind](spark, source, grid)
    folds_df = assign_group_folds(spec.rows, spec.entity, n_folds).drop(spec.entity)
    try:
        examples_df = build_training_examples(folds_df, folds_df.columns, n_folds)
    except EmptyTrainingSetError:
        null_scores = dict.fromkeys(spec.settings, [None] * n_folds)
        return JobResult(
            _build_score_table(spark, kind, null_scores, {}, spec.choose(null_scores))
        )

    scores = spec.fold_scores(
        examples_df, spec.featurizer, spec.label, spec.settings, n_folds
    )
    best_config = spec.choose(scores)
    best_model = spec.fit(examples_df, spec.featurizer, spec.label, best_config)
    if model:
        save_model(spark, best_model, model)
    return log_and_build_result(
        _build_score_table(
            spark,
            kind,
            scores,
            dict(examples_df.groupBy("fold").sum(WEIGHT).collect()),
            best_config,
        ),
        best=asdict(best_config),
        mean_score=mean_score(scores[best_config]),
        feature_weights=collect_records(
            feature_weights(spark, best_model).select("feature", "weight")
        ),
    )


def _build_churn_search_spec(
    spark: SparkSession, source: str, grid: BoostingGrid
) -> _SearchSpec:
    cleaned_df = extracts.clean_subscribers(
        read_table(spark, source, extracts.SUBSCRIBER_SCHEMA)
    )
    return _SearchSpec(
        rows=cut_lineage(cleaned_df.filter(is_labelled(extracts.LABEL))),
        entity=extracts.ID,
        label=extracts.LABEL,
        featurizer=churn_indexer(cleaned_df),
        settings=depth_grid(grid.depths),
        fold_scores=tree_fold_areas,
        choose=highest_mean,
        fit=fit_probability_tree,
    )


def _build_rul_search_spec(
    spark: SparkSession, source: str, grid: BoostingGrid
) -> _SearchSpec:
    return _SearchSpec(
        rows=training_readings(logs.read_log(spark, source)),
        entity="id",
        label=logs.LABEL,
        featurizer=FeatureEncoder(logs.FEATURES),
        settings=grid.settings(RUL_GBT_PARAMS),
        fold_scores=boosting_fold_errors,
        choose=lowest_mean,
        fit=fit_on_cells,
    )


def _build_score_table(
    spark: SparkSession,
    kind: str,
    scores: dict[TreeConfig, list[float | None]],
    fold_sizes: dict[int, int],
    best_config: TreeConfig,
) -> DataFrame:
    rows = []
    for config, fold_scores in scores.items():
        param_values = [
            asdict(config).get(name) for name in ("max_depth", "n_trees", "step_size")
        ]
        for fold, score in enumerate(fold_scores):
            rows.append(
                (
                    kind,
                    *param_values,
                    fold,
                    fold_sizes.get(fold, 0),
                    score,
                    config == best_config,
                )
            )
    return create_local_dataframe(spark, rows, _SCORE_SCHEMA)


def depth_search_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return the four-fold :func:`search_settings` scores for both models at depths 2, 5 and 10."""
    churn_result, rul_result = run_concurrently(
        spark,
        [
            lambda: search_settings(spark, "churn", extracts.subscribers_path(tables)),
            lambda: search_settings(spark, "rul", logs.train_log_path(tables)),
        ],
    )
    return churn_result.rows.union(rul_result.rows).drop("n_trees", "step_size")
