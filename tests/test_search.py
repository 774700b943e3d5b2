"""Test hyperparameter search with cross-validation folds grouped by subscriber or engine."""

import json
from collections import Counter
from statistics import fmean, pstdev

import pytest

from tablewright.cli import main
from tablewright.ml.store import load_model
from tablewright.plans.churn.sql import CLEANED_SUBSCRIBERS
from tablewright.plans.engines.logs import FEATURES, train_log_path
from tablewright.plans.engines.sql import TRAINING_LABELS
from tablewright.plans.search import depth_search_scores
from tablewright.plans.sql import finite
from tests.support import run_sql

ENTITY_LABEL_QUERIES = {
    "churn": f"SELECT subscriber_id, churn FROM ({CLEANED_SUBSCRIBERS}) WHERE churn IN (0, 1)",
    "rul": f"SELECT id, rul FROM ({TRAINING_LABELS}) WHERE {finite(FEATURES)}",
}


@pytest.mark.slow
def test_search_assigns_entity_folds_round_robin_and_selects_best_mean_score(
    spark, tables
):
    results = depth_search_scores(spark, tables).collect()
    for kind, select_best in (("churn", max), ("rul", min)):
        entities, labels = zip(*run_sql(ENTITY_LABEL_QUERIES[kind], tables))
        fold_by_entity = {
            entity: i % 4 for i, entity in enumerate(sorted(set(entities)))
        }
        fold_sizes, rows = Counter(map(fold_by_entity.get, entities)), [
            row for row in results if row.model == kind
        ]
        assert [row[1:4] for row in rows] == [
            (depth, fold, fold_sizes[fold]) for depth in (2, 5, 10) for fold in range(4)
        ]
        mean_scores = {
            depth: fmean(row.score for row in rows if row.max_depth == depth)
            for depth in (2, 5, 10)
        }
        best_depth = select_best(mean_scores, key=mean_scores.get)
        assert all(row.is_best == (row.max_depth == best_depth) for row in rows)
        assert (
            mean_scores[best_depth] > 0.75
            if kind == "churn"
            else mean_scores[best_depth] < 0.6 * pstdev(labels)
        )


def test_scores_are_null_for_empty_input(spark, empty_tables):
    rows = depth_search_scores(spark, empty_tables).collect()
    assert len(rows) == 24
    assert all(
        (row.n_rows, row.score, row.is_best) == (0, None, row.max_depth == 2)
        for row in rows
    )


def test_cli_runs_grid_search_and_saves_refitted_best_model(
    spark, small_tables, tmp_path, capsys
):
    path_args = [
        "--source",
        train_log_path(small_tables),
        "--model",
        f"{tmp_path}/model",
        "--output",
        f"{tmp_path}/out",
    ]
    grid_args = (
        "--kind rul --depths 1 --tree-counts 1 3 --step-sizes 0.1 0.5 --n-folds 2"
    )
    main(["search-settings", *path_args, *grid_args.split()])
    best_params = json.loads(capsys.readouterr().out)["best"]
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert len(rows) == 8
    assert {(row.n_trees, row.step_size) for row in rows if row.is_best} == {
        (best_params["n_trees"], best_params["step_size"])
    }
    assert (
        load_model(spark, f"{tmp_path}/model").stages[-1].getNumTrees
        == best_params["n_trees"]
    )
