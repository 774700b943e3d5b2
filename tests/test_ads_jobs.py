"""Test the ad jobs that write tables or train the click model."""

import numpy as np
import pytest

from tablewright.ml.features import describe_features
from tablewright.ml.store import load_model, save_model
from tablewright.plans.ads import ingest, model, sql
from tablewright.plans.ads.analysis import ctr_by_banner, ctr_by_hour
from tablewright.plans.ads.features import select_click_features, featurized_impressions
from tablewright.plans.ads.impressions import (
    deliveries_path,
    log_path,
    read_log,
    read_stored_log,
    with_hour_of_day,
)
from tests import awkward
from tests.support import (
    archived_files,
    assert_matches_sql,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    write_files,
)

DELIVERED_SQL = f"SELECT id, click FROM ({sql.DELIVERED_RECORDS})"


def test_ctr_results_are_sorted_by_key(spark, tables):
    for query in (ctr_by_banner, ctr_by_hour):
        keys = [row[0] for row in query(spark, tables).collect() if row[0] is not None]
        assert keys == sorted(keys)


def test_convert_deliveries_is_idempotent(spark, awkward_tables, tmp_path):
    input_dir = write_files(
        tmp_path / "in", archived_files(awkward_tables, "ad_csv_lines")
    )
    for _ in range(2):
        converted_df = ingest.convert_deliveries(
            spark, input_dir, f"{tmp_path}/out"
        ).rows
        assert_matches_sql(converted_df, sql.DELIVERED_RECORDS, awkward_tables)


def test_validation_counts_and_quarantines_invalid_records(
    spark, awkward_tables, tmp_path
):
    files = archived_files(awkward_tables, "ad_csv_lines")
    summary_df = ingest.validate_deliveries(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/bad"
    ).rows
    assert_matches_sql(summary_df, sql.DELIVERY_VALIDATION, awkward_tables)
    quarantined = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert all(files[row.file_name][row.line_no - 1] == row.line for row in quarantined)
    assert {row.reason for row in quarantined} == {
        "short",
        "long",
        "bad_number",
        "bad_label",
    }


def test_store_by_day_partitions_log_without_loss_or_duplication(
    spark, awkward_tables, tmp_path
):
    for compact in (False, True):
        ingest.store_by_day(spark, log_path(awkward_tables), str(tmp_path), compact)
        assert_matches_sql(
            read_log(spark, str(tmp_path)),
            "SELECT * FROM ad_impressions",
            awkward_tables,
        )
    days = {path.name.partition("=")[2] for path in tmp_path.glob("day_code=*")}
    assert days == {"250401", "250402", "__HIVE_DEFAULT_PARTITION__"}


def test_incremental_merge_matches_batch_merge_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    files = archived_files(awkward_tables, "ad_csv_lines")
    delivery_paths = [
        write_files(tmp_path / f"in{i}", {name: files[name]})
        for i, name in enumerate(files)
    ]
    current_log_path = log_path(awkward_tables)
    for step, delivery_path in enumerate(
        [*delivery_paths, deliveries_path(awkward_tables)]
    ):
        merged_df = ingest.merge_deliveries(
            spark,
            current_log_path,
            delivery_path,
            f"{tmp_path}/log{step}",
            f"{tmp_path}/bad",
        ).rows
        current_log_path = f"{tmp_path}/log{step}"
        if step >= len(delivery_paths) - 1:
            assert_matches_sql(merged_df, sql.MERGED_LOG, awkward_tables)
    rejected = spark.read.parquet(f"{tmp_path}/bad").collect()
    assert {row.reason for row in rejected} == {"short", "long", "no_id"}
    assert all(files[row.file_name][row.line_no - 1] == row.line for row in rejected)


def test_featurization_preserves_feature_and_label_metadata(spark, awkward_tables):
    featurized_df = featurized_impressions(spark, awkward_tables)
    expected_names = run_sql(
        f"SELECT column_name FROM ({sql.CATEGORICAL_FEATURES}) ORDER BY feature_no",
        awkward_tables,
    )
    assert [
        (feature.name,) for feature in describe_features(featurized_df)
    ] == expected_names
    labels_sql = "SELECT click::VARCHAR FROM ad_impressions WHERE click IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1"
    label_values = featurized_df.schema["label"].metadata["ml_attr"]["vals"]
    assert [(value,) for value in label_values] == run_sql(labels_sql, awkward_tables)


def test_score_is_click_probability_and_unchanged_after_model_reload(spark, tmp_path):
    # Clicks are the majority class here, and the row count is below the feature cardinality limit.
    impressions_df = spark.range(30).selectExpr(
        "string(id) AS site", "int(id >= 5) AS click"
    )
    fitted_model = model.fit_click_model(
        impressions_df, select_click_features(impressions_df)
    )
    for _ in range(2):
        save_model(spark, fitted_model, f"{tmp_path}/model")
    test_df = spark.range(32).selectExpr(
        "id", "string(nullif(id, 31)) AS site", "0 AS click", "0 AS hour"
    )
    scores = [
        row.score
        for row in model.score_impressions(
            test_df, load_model(spark, f"{tmp_path}/model")
        ).collect()
    ]
    assert [score > 0.5 for score in scores[:30]] == [site >= 5 for site in range(30)]
    assert None not in scores
    assert scores == [
        row.score for row in model.score_impressions(test_df, fitted_model).collect()
    ]


@pytest.mark.parametrize("which", ["small_tables", "awkward_tables"])
def test_wide_model_scores_match_exact_logistic_regression_solution(
    spark, request, which
):
    data_dir = request.getfixturevalue(which)
    select_list = f"id, click, {', '.join(model.WIDE_FEATURES[:-1])}, try_cast(substr(hour::VARCHAR, 7, 2) AS INT)"
    train_rows = run_sql(
        f"SELECT {select_list} FROM ad_impressions WHERE click IN (0, 1)", data_dir
    )
    test_rows = run_sql(
        f"SELECT {select_list} FROM ({sql.DELIVERED_RECORDS})", data_dir
    )
    terms = list(
        dict.fromkeys(
            term for row in train_rows for term in enumerate(row[2:], start=2)
        )
    )
    design_matrix = np.array(
        [
            [1.0, *(row[i] == value for i, value in terms)]
            for row in train_rows + test_rows
        ]
    )
    x_train, x_test = np.split(design_matrix, [len(train_rows)])
    weights, penalties = np.zeros(x_train.shape[1]), np.array([0, *[10] * len(terms)])
    for _ in range(8):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        gradient = (
            x_train.T @ (probs - [row[1] for row in train_rows]) + penalties * weights
        )
        weights -= np.linalg.solve(
            (x_train.T * probs * (1 - probs)) @ x_train + np.diag(penalties), gradient
        )

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (repr(tuple(row[:2])), row[2]))

    expected = sort_rows(
        (*row[:2], score)
        for row, score in zip(test_rows, 1 / (1 + np.exp(-x_test @ weights)))
    )
    actual = sort_rows(model.wide_delivery_scores(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=0.002
    )


@pytest.mark.parametrize(("clicks", "n_weights"), [((0, 1), 22), ((1, 2), 0)])
def test_wide_model_weights_map_to_feature_values_and_require_both_classes(
    spark, awkward_tables, tmp_path, clicks, n_weights
):
    rows = [
        {"click": click, "site_id": site} for click, site in zip(clicks, ("a=b", None))
    ]
    data_dir = awkward.write_tables(tmp_path, {"ad_impressions": rows})
    weights = model.train_wide_click_model(
        spark, log_path(data_dir), f"{tmp_path}/model"
    ).rows.collect()
    scores = model.score_deliveries(
        spark, f"{tmp_path}/model", deliveries_path(awkward_tables)
    ).rows.collect()
    assert len(weights) == n_weights and {row.score is None for row in scores} == {
        not n_weights
    }
    has_positive_weight = {
        row.value: row.weight > 0 for row in weights if row.column_name == "site_id"
    }
    assert has_positive_weight == ({"a=b": False, None: True} if n_weights else {})


@pytest.mark.slow
def test_click_job_from_compressed_files(spark, tables, tmp_path):
    files = {
        f"{name}.gz": lines
        for name, lines in archived_files(tables, "ad_csv_lines").items()
    }
    result = model.run_click_job(
        spark,
        write_files(tmp_path / "in", files),
        f"{tmp_path}/log",
        f"{tmp_path}/model",
    )
    rows = result.rows.collect()
    test_rows = [row for row in rows if row.is_test]
    assert_same_rows(
        [row[:2] for row in rows],
        run_sql(f"{DELIVERED_SQL} WHERE click IN (0, 1)", tables),
    )
    assert len(test_rows) / len(rows) == pytest.approx(0.3, abs=0.03)
    assert all(row.prediction == (row.score > 0.5) for row in rows)
    assert result.report["test_auc"] == pytest.approx(
        pairwise_auc((row.score, row.click) for row in test_rows)
    )
    assert result.report["test_auc"] > 0.55
    assert result.report["test_accuracy"] == sum(
        row.prediction == row.click for row in test_rows
    ) / len(test_rows)
    assert sum(
        entry["weight"] for entry in result.report["feature_weights"]
    ) == pytest.approx(1)
    assert_same_rows(model.click_job_scores(spark, tables).collect(), rows)


@pytest.mark.slow
def test_feature_importances_are_ranked_and_normalized(spark, tables):
    rows = model.click_feature_weights(spark, tables).collect()
    importances = {row.feature: row.weight for row in rows}
    assert set(importances) == set(
        select_click_features(with_hour_of_day(read_stored_log(spark, tables)))
    )
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert [row.weight_rank for row in rows] == list(range(1, len(rows) + 1))
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["site_category"] > max(0.07, importances["c1"])


@pytest.mark.slow
def test_deliveries_are_scored_by_the_saved_model(spark, tables):
    rows = model.delivery_scores(spark, tables).collect()
    assert_same_rows([row[:2] for row in rows], run_sql(DELIVERED_SQL, tables))
    assert all(
        0 < row.score < 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert pairwise_auc((row.score, row.click) for row in rows) > 0.66
