"""Test the remaining useful life (RUL) model against brute-force references and holdout error."""

import math
from collections import defaultdict
from dataclasses import replace
from itertools import pairwise
from statistics import correlation, fmean, pstdev

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from tablewright.ml.explain import describe_trees, tree_nodes
from tablewright.ml.features import FeatureEncoder
from tablewright.ml.scoring import with_prediction
from tablewright.ml.store import load_model, publish_model
from tablewright.ml.tuning import BoostingGrid
from tablewright.plans.engines import model, scoring, sql
from tablewright.plans.engines.labels import holdout_labels, last_readings
from tablewright.plans.engines.logs import (
    FEATURES,
    holdout_log_path,
    is_valid_reading,
    labels_path,
    read_stored_train_log,
    train_log_path,
)
from tablewright.plans.sql import finite
from tests.support import (
    archived_files,
    assert_same_rows,
    run_sql,
    sensor_lines,
    sql_records,
    write_files,
)

TEST_GBT_PARAMS = replace(model.RUL_GBT_PARAMS, n_trees=4, max_depth=3)
TRAINING_ROWS_SQL = f"SELECT * FROM ({sql.TRAINING_LABELS}) WHERE {finite(FEATURES)}"
TEST_ROWS_SQL = f"SELECT id, cycle, rul, {finite(FEATURES)} FROM ({sql.HOLDOUT_LABELS})"
LABELLED_ENGINES_SQL = f"SELECT * FROM ({sql.HOLDOUT_LABELS}) WHERE rul IS NOT NULL"


def input_paths(data_dir):
    return train_log_path(data_dir), holdout_log_path(data_dir), labels_path(data_dir)


def error(pairs):
    return math.sqrt(
        fmean(
            (actual - predicted) ** 2
            for actual, predicted in pairs
            if None not in (actual, predicted)
        )
    )


def label_stddev(data_dir):
    return pstdev(row["rul"] for row in sql_records(TRAINING_ROWS_SQL, data_dir))


def build_predictor(node_rows):
    nodes = {(node.tree_no, node.node_id): node for node in node_rows}
    roots = [node for node in node_rows if node.node_id == 1]

    def predict_tree(node, reading):
        while node.feature:
            node = nodes[
                node.tree_no,
                2 * node.node_id + (reading[node.feature] > node.threshold),
            ]
        return node.leaf_value

    return lambda reading: sum(predict_tree(root, reading) for root in roots)


def assert_test_set_scored(result, data_dir):
    rows = result.rows.collect()
    assert_same_rows(
        [(*row[:3], row.prediction is not None) for row in rows],
        run_sql(TEST_ROWS_SQL, data_dir),
    )
    assert result.report["test_rmse"] == pytest.approx(
        error((row.rul, row.prediction) for row in rows)
    )
    return rows


def test_last_readings_are_sorted_by_id(spark, tables):
    ids = [row.id for row in last_readings(spark, tables).collect()]
    assert ids == sorted(ids)


@pytest.mark.parametrize("job", [model.run_train_job, model.run_formula_job])
def test_job_results_match_for_text_and_table_inputs(spark, tables, tmp_path, job):
    train_dir = write_files(
        tmp_path / "train", {"train.txt": sensor_lines(tables, "engine_train")[::-1]}
    )
    test_dir = write_files(
        tmp_path / "test", {"test.txt.gz": sensor_lines(tables, "engine_test")}
    )
    labels_dir = write_files(
        tmp_path / "labels", archived_files(tables, "engine_label_lines")
    )
    rows = assert_test_set_scored(
        job(spark, train_dir, test_dir, labels_dir, trees=TEST_GBT_PARAMS), tables
    )
    assert_same_rows(
        rows, job(spark, *input_paths(tables), trees=TEST_GBT_PARAMS).rows.collect()
    )


@pytest.mark.parametrize("job", [model.run_train_job, model.run_formula_job])
def test_jobs_handle_invalid_readings_and_report_missing_labels(
    spark, awkward_tables, caplog, job
):
    result = job(spark, *input_paths(awkward_tables), trees=TEST_GBT_PARAMS)
    assert_test_set_scored(result, awkward_tables)
    assert (result.report["n_labels"], result.report["n_test_engines"]) == (7, 8)
    assert "7 labels for 8 test engines" in caplog.text


def test_formula_selects_features(spark, small_tables):
    features_df = model.formula_features(spark, small_tables, "rul ~ s11 + cycle:s9")
    expected = f"""SELECT id, cycle, [s11, cycle * s9::DOUBLE], rul::DOUBLE FROM ({sql.TRAINING_LABELS})
                   WHERE {finite(["s11", "cycle", "s9"])}"""
    assert_same_rows(features_df.collect(), run_sql(expected, small_tables))


@pytest.mark.parametrize("formula", ["rul ~ s11 + s4", "rul ~ s11 + cycle:s9"])
def test_formula_job_fits_custom_formulas(spark, tables, formula):
    result = model.run_formula_job(
        spark, *input_paths(tables), formula, TEST_GBT_PARAMS
    )
    assert 0 < result.report["test_rmse"] < 0.8 * label_stddev(tables)


def test_formula_job_rejects_non_rul_label(spark, small_tables):
    with pytest.raises(ValueError, match="model of rul"):
        model.run_formula_job(spark, *input_paths(small_tables), "s9 ~ cycle")


def test_tree_nodes_reproduce_predictions(spark, small_tables):
    train_df = read_stored_train_log(spark, small_tables)
    fitted = model.fit_life_model(train_df, TEST_GBT_PARAMS)
    nodes = tree_nodes(spark, fitted)
    readings = with_prediction(model.training_readings(train_df), fitted).collect()
    assert list(map(build_predictor(nodes), readings)) == pytest.approx(
        [reading.prediction for reading in readings]
    )
    lines = describe_trees(nodes).splitlines()
    assert len(lines) == len(nodes)
    assert lines[0] == f"tree 1: if {nodes[0].feature} <= {nodes[0].threshold}"


def test_tuning_saves_best_model_refitted_on_all_rows(spark, tables, tmp_path):
    grid = BoostingGrid(tree_counts=(1, 3), depths=(1, 3), step_sizes=(0.1,))
    result = model.run_tune_job(spark, *input_paths(tables), f"{tmp_path}/model", grid)
    rows = result.rows.collect()
    (best,) = [row for row in rows if row.is_best]
    assert best.cv_rmse == min(row.cv_rmse for row in rows)
    assert [row for row in rows if row.test_rmse is not None] == [best]
    assert (
        (result.report["n_trees"], result.report["max_depth"])
        == (best.n_trees, best.max_depth)
        == (3, 3)
    )

    refitted = model.fit_life_model(
        read_stored_train_log(spark, tables), replace(TEST_GBT_PARAMS, n_trees=3)
    )
    for fitted in (refitted, load_model(spark, f"{tmp_path}/model")):
        predictions_df = with_prediction(holdout_labels(spark, tables), fitted).select(
            "rul", "prediction"
        )
        assert error(predictions_df.collect()) == pytest.approx(best.test_rmse)


@pytest.mark.parametrize("which", ["small_tables", "awkward_tables"])
def test_errors_by_horizon_match_brute_force(spark, request, tmp_path, which):
    data_dir = request.getfixturevalue(which)
    model_path = f"{tmp_path}/model"
    train_path, test_path, test_labels_path = input_paths(data_dir)
    model.train_life_model(spark, train_path, model_path, TEST_GBT_PARAMS)
    readings = with_prediction(
        spark.read.parquet(test_path), load_model(spark, model_path)
    ).collect()

    failure_cycles = {
        row["id"]: row["cycle"] + row["rul"]
        for row in sql_records(LABELLED_ENGINES_SQL, data_dir)
    }
    bands = defaultdict(list)
    for reading in readings:
        if reading.id in failure_cycles and reading.prediction is not None:
            rul = failure_cycles[reading.id] - reading.cycle
            bands[rul // 4 * 4].append((rul, reading.prediction))
    expected = [
        (start, len(pairs), error(pairs), fmean(b - a for a, b in pairs))
        for start, pairs in bands.items()
    ]
    assert len(expected) > 1
    assert_same_rows(
        scoring.assess_by_horizon(
            spark, model_path, test_path, test_labels_path, 4
        ).rows.collect(),
        expected,
    )


def test_published_model_overwrites_previous_and_loads_in_jvm(
    spark, awkward_tables, tmp_path
):
    train_path, test_path, _ = input_paths(awkward_tables)
    for gbt_params in (replace(TEST_GBT_PARAMS, n_trees=1), TEST_GBT_PARAMS):
        result = model.run_publish_job(
            spark, train_path, test_path, f"{tmp_path}/life", gbt_params
        )
    fitted = model.fit_life_model(spark.read.parquet(train_path), TEST_GBT_PARAMS)
    test_df = spark.read.parquet(test_path)
    expected = (
        with_prediction(test_df, fitted)
        .select(result.rows.columns)
        .dropna(subset="prediction")
        .collect()
    )
    assert_same_rows(result.rows.collect(), expected)

    jvm_model = spark._jvm.org.apache.spark.ml.PipelineModel.load(f"{tmp_path}/life")
    scored_df = DataFrame(jvm_model.transform(test_df._jdf), spark)
    assert scored_df.dropna(subset="prediction").count() == test_df.count()
    assert_same_rows(
        scored_df.filter(is_valid_reading()).select(result.rows.columns).collect(),
        expected,
    )
    with pytest.raises(FileExistsError):
        publish_model(spark, PipelineModel([]), str(tmp_path))
    with pytest.raises(ValueError, match="FeatureEncoder"):
        publish_model(spark, fitted, f"{tmp_path}/life")


@pytest.mark.slow
def test_published_model_predictions_decrease_with_wear(spark, tables):
    predictions_df = model.published_model_predictions(spark, tables)
    s11, cycles, predictions = zip(
        *predictions_df.select("s11", "cycle", "prediction").collect()
    )
    assert (
        correlation(s11, predictions) < -0.7 and correlation(cycles, predictions) < -0.4
    )


@pytest.mark.slow
def test_full_model_rmse_is_lowest_near_failure(spark, tables):
    bands = scoring.errors_by_horizon(spark, tables).collect()
    valid_count_sql = f"SELECT count(*) FROM engine_test SEMI JOIN ({LABELLED_ENGINES_SQL}) USING (id) WHERE {finite(FEATURES)}"
    assert [(sum(band.n_rows for band in bands),)] == run_sql(valid_count_sql, tables)
    assert bands[0].band_start == 0 and bands[0].rmse == min(
        band.rmse for band in bands
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "query", [model.train_job_predictions, model.formula_job_predictions]
)
def test_full_models_outperform_mean_baseline(spark, tables, query):
    rows = [row for row in query(spark, tables).collect() if row.prediction is not None]
    mean_label = fmean(row["rul"] for row in sql_records(TRAINING_ROWS_SQL, tables))
    assert error((row.rul, row.prediction) for row in rows) < 0.6 * error(
        (row.rul, mean_label) for row in rows
    )


@pytest.mark.slow
def test_boosting_curve_final_rmse_matches_exported_trees(spark, tables):
    curve = model.boosting_curve(spark, tables).collect()
    nodes = model.rul_model_trees(spark, tables).collect()
    assert (
        [row.n_trees for row in curve]
        == sorted({node.tree_no for node in nodes})
        == list(range(1, 101))
    )
    assert all(
        curr.train_rmse <= prev.train_rmse + 1e-9 for prev, curr in pairwise(curve)
    )
    assert all(
        node.node_id < 64 and (node.leaf_value is None) == bool(node.feature)
        for node in nodes
    )

    predict = build_predictor(nodes)
    test_sql = f"SELECT * FROM ({sql.HOLDOUT_LABELS}) WHERE {finite(FEATURES)}"
    for query, reported_rmse in (
        (TRAINING_ROWS_SQL, curve[-1].train_rmse),
        (test_sql, curve[-1].test_rmse),
    ):
        assert reported_rmse == pytest.approx(
            error((row["rul"], predict(row)) for row in sql_records(query, tables))
        )
        assert 0 < reported_rmse < 0.55 * label_stddev(tables)


@pytest.mark.slow
def test_tuning_evaluates_full_param_grid(spark, tables):
    rows = model.tune_job_errors(spark, tables).collect()
    assert {row[:3] for row in rows} == {
        (n, d, s) for n in (10, 50, 100) for d in (5, 10) for s in (0.1, 0.2)
    }
    rmse_values = [row.cv_rmse for row in rows] + [
        row.test_rmse for row in rows if row.is_best
    ]
    assert len(rmse_values) == 13
    assert all(0 < rmse < 0.8 * label_stddev(tables) for rmse in rmse_values)
