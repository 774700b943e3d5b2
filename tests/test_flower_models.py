"""Test the flower logistic regression models against reference solvers and holdout accuracy."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tablewright.ml.logistic import coefficient_table, fit_multinomial
from tablewright.plans.flowers import model
from tablewright.plans.flowers.measurements import MEASUREMENTS, measurement_files_path
from tablewright.plans.flowers.sql import FEATURIZED_FLOWERS, FLOWER_RECORDS
from tablewright.plans.sql import finite
from tests import awkward
from tests.support import archived_files, assert_same_rows, run_sql, write_files

VALID_RECORDS_QUERY = f"SELECT * FROM ({FLOWER_RECORDS}) WHERE class IS NOT NULL AND {finite(MEASUREMENTS)}"


def compute_log_probabilities(x, weights):
    margins = x @ weights.T
    return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)


def compute_l2_objective(x, y, weights, penalty):
    return (
        -(y * compute_log_probabilities(x, weights)).sum()
        + penalty * (weights[:, 1:] ** 2).sum() / 2
    )


def compute_min_l2_objective(x, y, penalty):
    """Return the minimum of the L2-regularised objective, using Newton's method with a line search."""
    k, d = y.shape[1], x.shape[1]
    weights, l2_penalties = np.zeros((k, d)), np.tile([0, *[penalty] * (d - 1)], k)
    for _ in range(60):
        p = np.exp(compute_log_probabilities(x, weights))
        gradient = ((p - y).T @ x).ravel() + l2_penalties * weights.ravel()
        hessian_blocks = [
            [(x.T * (p[:, a] * ((a == b) - p[:, b]))) @ x for b in range(k)]
            for a in range(k)
        ]
        step = np.linalg.solve(
            np.block(hessian_blocks) + np.diag(l2_penalties + 1e-8), gradient
        ).reshape(k, d)
        weights = min(
            (weights - step / 2**i for i in range(12)),
            key=lambda w: compute_l2_objective(x, y, w, penalty),
        )
    return compute_l2_objective(x, y, weights, penalty)


def load_training_data_and_weights(spark, data_dir, query):
    flowers = run_sql(f"SELECT features, class FROM ({FEATURIZED_FLOWERS})", data_dir)
    classes = sorted({label for _, label in flowers})
    terms = ["intercept", *MEASUREMENTS]
    coefficients = {
        (label, term): value for label, term, value in query(spark, data_dir).collect()
    }
    assert len(coefficients) == len(classes) * len(terms)
    x = np.array([[1, *features] for features, _ in flowers])
    y = np.array(
        [[label == class_name for class_name in classes] for _, label in flowers],
        dtype=float,
    )
    return (
        x,
        y,
        np.array([[coefficients[label, term] for term in terms] for label in classes]),
    )


@pytest.fixture(params=["small_tables", "tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_unregularised_coefficients_minimise_loss(spark, folder):
    x, y, weights = load_training_data_and_weights(
        spark, folder, model.logistic_coefficients
    )
    assert (
        compute_l2_objective(x, y, weights, 0) - compute_min_l2_objective(x, y, 0)
    ) / len(x) < 0.002
    assert np.abs(weights.sum(axis=0)).max() < 1e-6


def test_ridge_coefficients_minimise_objective(spark, folder):
    x, y, weights = load_training_data_and_weights(
        spark, folder, model.ridge_coefficients
    )
    assert compute_l2_objective(x, y, weights, 1) < 1.001 * compute_min_l2_objective(
        x, y, 1
    )
    assert abs(weights[:, 0].sum()) < 1e-6


def test_single_class_has_zero_coefficients(spark, tmp_path):
    flowers = [
        {**dict.fromkeys(MEASUREMENTS, float(size)), "class": "only"}
        for size in range(5)
    ]
    rows = model.logistic_coefficients(
        spark, awkward.write_tables(tmp_path, {"flowers": flowers})
    ).collect()
    assert [row.coefficient for row in rows] == [0] * 5


def test_l1_penalty_zeroes_noise_feature_coefficients(spark):
    df = spark.range(600).selectExpr(
        "id % 3 + rand(1) AS signal", "rand(2) AS noise", "string(id % 3) AS kind"
    )
    fitted = fit_multinomial(df, ["signal", "noise"], "kind", penalty=30, l1_share=1)
    nonzero_df = coefficient_table(spark, fitted).filter("coefficient <> 0")
    assert {row.term for row in nonzero_df.collect()} == {"intercept", "signal"}


def test_multinomial_fits_1000_classes(spark):
    df = spark.range(1000).selectExpr("id / 1000 AS size", "string(id) AS kind")
    assert (
        coefficient_table(
            spark, fit_multinomial(df, ["size"], "kind", penalty=100)
        ).count()
        == 2000
    )


def compute_min_elastic_net_objective(x, y, strength):
    """Return the minimum elastic net objective on standardised features, using accelerated proximal gradient."""
    weights = lookahead = np.zeros((y.shape[1], x.shape[1]))
    step = 2 / np.linalg.eigvalsh(x.T @ x / len(x))[-1]
    for n in range(1500):
        updated = lookahead - step * (
            np.exp(compute_log_probabilities(x, lookahead)) - y
        ).T @ x / len(x)
        soft_thresholded = np.maximum(
            np.abs(updated[:, 1:]) - 0.2 * step * strength, 0
        ) / (1 + 0.8 * step * strength)
        updated[:, 1:] = np.sign(updated[:, 1:]) * soft_thresholded
        weights, lookahead = updated, updated + n / (n + 3) * (updated - weights)
    return compute_l2_objective(x, y, weights, 0) / len(
        x
    ) + compute_elastic_net_penalty(weights[:, 1:], strength)


def compute_elastic_net_penalty(weights, strength):
    return strength * (0.2 * np.abs(weights) + 0.4 * weights**2).sum()


@pytest.mark.parametrize("which", ["small_tables", "awkward_tables"])
def test_regularisation_path_minimises_objective_at_each_strength(
    spark, request, which
):
    data_dir = request.getfixturevalue(which)
    path_df = model.penalty_path_coefficients(spark, data_dir)
    for strength in (0.001, 0.01, 0.1, 1):
        x, y, weights = load_training_data_and_weights(
            spark,
            data_dir,
            lambda *_: path_df.filter(path_df.strength == strength).drop("strength"),
        )
        stddevs = x[:, 1:].std(axis=0, ddof=1)
        objective = compute_l2_objective(x, y, weights, 0) / len(
            x
        ) + compute_elastic_net_penalty(weights[:, 1:] * stddevs, strength)
        x[:, 1:] = (x[:, 1:] - x[:, 1:].mean(axis=0)) / np.where(
            stddevs > 0, stddevs, 1
        )
        assert objective == pytest.approx(
            compute_min_elastic_net_objective(x, y, strength), abs=0.002
        )
        assert abs(weights[:, 0].sum()) < 1e-6
    assert (weights[:, 1:] == 0).mean() > 0.5


def test_regularisation_path_is_empty_for_empty_input(spark, empty_tables):
    assert model.penalty_path_coefficients(spark, empty_tables).collect() == []


def test_logistic_job_from_files(spark, tables, tmp_path):
    result = model.run_logistic_job(
        spark, write_files(tmp_path, archived_files(tables, "flower_csv_lines"))
    )
    rows = result.rows.collect()
    test_rows = [row for row in rows if row.is_test]
    assert_same_rows([row[:5] for row in rows], run_sql(VALID_RECORDS_QUERY, tables))
    assert len(test_rows) / len(rows) == pytest.approx(0.3, abs=0.03)
    assert (
        result.report["test_accuracy"]
        == fmean(row["class"] == row.predicted_class for row in test_rows)
        > 0.9
    )

    coefficients = result.report["coefficients"]
    classes = [entry["class"] for entry in coefficients[::5]]
    weights = np.array([entry["coefficient"] for entry in coefficients]).reshape(-1, 5)
    probabilities = np.exp(
        compute_log_probabilities(np.array([[1, *row[:4]] for row in rows]), weights)
    )
    assert [row.predicted_class for row in rows] == [
        classes[i] for i in probabilities.argmax(axis=1)
    ]
    assert [row.probability for row in rows] == pytest.approx(probabilities.max(axis=1))


def test_ridge_job(spark, tables):
    result = model.run_ridge_job(spark, measurement_files_path(tables))
    rows = result.rows.collect()
    report = result.report
    outcomes = Counter(
        (row["class"], row.predicted_class) for row in rows if row.is_test
    )
    assert_same_rows([row[:5] for row in rows], run_sql(VALID_RECORDS_QUERY, tables))
    assert outcomes.total() == -(-3 * len(rows) // 10)
    assert (
        report["test_accuracy"]
        == sum(n for (a, b), n in outcomes.items() if a == b) / outcomes.total()
        > 0.9
    )
    confusion_matrix = {
        (actual, predicted): n
        for actual, predicted, n in result.tables["confusion_matrix"].collect()
    }
    assert Counter(confusion_matrix) == outcomes
    class_metrics = result.tables["class_report"].filter("row_kind = 'class'").collect()
    assert sum(row.support for row in class_metrics) == outcomes.total()


@pytest.mark.parametrize(
    "query", [model.logistic_job_predictions, model.ridge_job_predictions]
)
def test_unseen_classes_are_retained_but_never_predicted(spark, tmp_path, query):
    lines = [f"{i % 2},1,1,{i % 5},common{i % 2}" for i in range(60)] + [
        f"9,{i},9,9,lone{i}" for i in range(12)
    ]
    data_dir = awkward.write_tables(
        tmp_path,
        {"flower_csv_lines": awkward.to_line_archive({"f.csv": [*lines, "1,1,,1,x"]})},
    )
    rows = query(spark, data_dir).collect()
    train_classes = {row["class"] for row in rows if not row.is_test}
    assert len(rows) == len(lines)
    assert (
        {row.predicted_class for row in rows}
        <= train_classes
        < {row["class"] for row in rows}
    )
