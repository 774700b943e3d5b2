"""Test that tree depth tuning reuses a single fit per fold for all candidate depths."""

import pytest

from tablewright.ml.examples import WEIGHT, build_training_examples
from tablewright.ml.features import FeatureIndexer
from tablewright.ml.learners import TreeConfig, fit_probability_tree
from tablewright.ml.scoring import with_probability
from tablewright.ml.tuning import tree_fold_areas
from tablewright.operators.roc import area_under_roc


def test_depth_search_fits_once_per_fold_and_matches_auc_of_separate_fits(
    spark, monkeypatch
):
    feature_exprs = [
        "id % 50 AS age",
        "string(nullif(id % 7, 3)) AS plan",
        "pmod(hash(id, 1), 2) AS fold",
    ]
    df = spark.range(2000).selectExpr(
        *feature_exprs, "int(pmod(hash(id), 90) < age + 5 * (id % 7) - 20) AS churn"
    )
    examples_df = build_training_examples(df, df.columns)
    indexer = FeatureIndexer(["age"], ["plan"])
    configs = [TreeConfig(1), TreeConfig(3), TreeConfig(8)]
    fitted_configs = []

    def record_fit(*args):
        fitted_configs.append(args[-1])
        return fit_probability_tree(*args)

    monkeypatch.setattr("tablewright.ml.tuning.fit_probability_tree", record_fit)
    fold_aucs = tree_fold_areas(examples_df, indexer, "churn", configs, n_folds=3)
    assert fitted_configs == [TreeConfig(8)] * 3
    for config in configs:
        reference_model = fit_probability_tree(
            examples_df.filter("fold <> 0"), indexer, "churn", config
        )
        scored_df = with_probability(examples_df.filter("fold = 0"), reference_model)
        assert fold_aucs[config][0] == pytest.approx(
            area_under_roc(scored_df, "score", "churn", weight=WEIGHT).first().auc
        )
        assert fold_aucs[config][2] is None
