"""Test that fitting boosting configs jointly matches Spark ML's models, using fewer passes over fewer rows."""

from dataclasses import replace

import numpy as np
import pytest

from tablewright.ml import boosting
from tablewright.ml.examples import build_training_examples
from tablewright.ml.features import FeatureEncoder
from tablewright.ml.learners import BoostingConfig, fit_boosted_regressor
from tablewright.ml.scoring import rmse_by_tree_count
from tablewright.ml.tuning import BoostingGrid, boosting_fold_errors
from tests.support import count_jobs

ENCODER = FeatureEncoder(["constant", "a", "b", "c"])


@pytest.fixture(scope="module")
def examples(spark):
    feature_exprs = [
        "1 AS constant",
        "id % 97 - 20 AS a",
        "sin(id % 900) AS b",
        "id % 3 AS c",
        "int(id % 2) AS fold",
    ]
    df = spark.range(1500).selectExpr(
        *feature_exprs, "int(a * b + 9 * c + hash(id) % 7) AS y"
    )
    return build_training_examples(df.union(df.filter("a < 0")), df.columns)


def test_joint_fit_matches_separate_fits_across_depths(examples):
    train_df = examples.filter("fold = 0")
    validation_df = examples.filter("fold = 1")
    configs = [
        BoostingConfig(10, n_trees=3),
        BoostingConfig(3, n_trees=2, step_size=0.3),
        BoostingConfig(0, n_trees=1),
    ]
    curves = boosting.error_curves(
        validation_df,
        ENCODER,
        "y",
        boosting.fit_boosted_ensembles(train_df, ENCODER, "y", configs),
    )
    for config, curve in zip(configs, curves, strict=True):
        expected = rmse_by_tree_count(
            validation_df, fit_boosted_regressor(train_df, ENCODER, "y", config)
        )
        assert curve == pytest.approx(expected, rel=1e-12)


def test_binned_fit_across_multiple_tasks_matches_spark_ml(examples, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 500)
    monkeypatch.setattr(boosting, "_BINS_PER_PASS", 300)
    monkeypatch.setattr(boosting, "_TREES_BETWEEN_CHECKPOINTS", 2)
    config = BoostingConfig(max_depth=3, n_trees=4)
    actual, expected = (
        fit(examples, ENCODER, "y", config)
        for fit in (boosting.fit_on_cells, fit_boosted_regressor)
    )
    assert rmse_by_tree_count(examples, actual) == pytest.approx(
        rmse_by_tree_count(examples, expected), rel=1e-12
    )
    assert list(actual.stages[1].featureImportances) == pytest.approx(
        list(expected.stages[1].featureImportances)
    )


def test_aggregate_by_bins_returns_total_weight_and_weighted_mean_label(spark):
    df = spark.range(4).selectExpr(
        "double(id) AS x", "double(id + 1) AS weight", "double(id) AS label"
    )
    assert sorted(boosting.aggregate_by_bins(df, [np.array([1.0])], 2).collect()) == [
        (1, 3, 2 / 3),
        (np.inf, 7, 18 / 7),
    ]


def test_larger_grid_does_not_increase_job_count(spark, examples):
    def count_grid_jobs(grid):
        return count_jobs(
            spark,
            lambda: boosting_fold_errors(
                examples, ENCODER, "y", grid.settings(BoostingConfig()), 2
            ),
        )

    base_grid = BoostingGrid(tree_counts=[2], depths=[3], step_sizes=[0.1])
    assert (
        count_grid_jobs(replace(base_grid, depths=[2, 3], step_sizes=[0.1, 0.2]))
        == count_grid_jobs(base_grid)
        > 0
    )


def test_cross_validation_supports_categorical_features(examples):
    encoder = FeatureEncoder(["a"], {"c": ["1", "0", "2"]})
    config = BoostingConfig(max_depth=2, n_trees=1)
    model = fit_boosted_regressor(examples.filter("fold = 1"), encoder, "y", config)
    errors = boosting_fold_errors(examples, encoder, "y", [config], 2)[config]
    assert errors[:1] == pytest.approx(
        rmse_by_tree_count(examples.filter("fold = 0"), model)
    )
