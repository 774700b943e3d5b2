"""Remaining useful life (RUL) model based on gradient-boosted regression trees."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright.functions.numbers import all_finite
from tablewright.ml.boosting import fit_on_cells
from tablewright.ml.examples import build_training_examples
from tablewright.ml.explain import (
    describe_trees,
    feature_weights,
    node_table,
    tree_nodes,
)
from tablewright.ml.features import FeatureEncoder, fit_formula
from tablewright.ml.learners import BoostingConfig, fit_boosted_regressor
from tablewright.ml.scoring import rmse_by_tree_count, with_prediction
from tablewright.ml.store import load_model, publish_model, save_model
from tablewright.ml.tuning import (
    MAX_PARALLEL_FITS,
    N_FOLDS,
    BoostingGrid,
    boosting_fold_errors,
    lowest_mean,
    mean_score,
)
from tablewright.operators.lifecycle import with_remaining_life
from tablewright.operators.metrics import rmse
from tablewright.operators.splitting import assign_folds
from tablewright.plans.engines.labels import holdout_labels, holdout_set
from tablewright.plans.engines.logs import (
    FEATURES,
    LABEL,
    holdout_log_path,
    is_valid_reading,
    labels_path,
    read_log,
    read_stored_train_log,
    train_log_path,
)
from tablewright.plans.results import JobResult, log_and_build_result
from tablewright.session import run_concurrently
from tablewright.sources.tables import create_local_dataframe
from tablewright.workspace import scratch_path

logger = logging.getLogger(__name__)

RUL_GBT_PARAMS = BoostingConfig(n_trees=100, max_depth=5, step_size=0.1, seed=5)
TUNING_GRID = BoostingGrid(
    tree_counts=(10, 50, 100), depths=(5, 10), step_sizes=(0.1, 0.2)
)

FORMULA = "rul ~ cycle + s9 + s11 + s14 + s15"
STUMP_GBT_PARAMS = replace(RUL_GBT_PARAMS, max_depth=1, step_size=0.2)


def training_readings(log: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Label a run-to-failure log and keep readings with finite features. Dropped rows still count towards lifetime."""
    return with_remaining_life(_select_log_columns(log, features)).filter(
        all_finite([*features, LABEL])
    )


def fit_life_model(
    log: DataFrame, trees: BoostingConfig = RUL_GBT_PARAMS
) -> PipelineModel:
    """Fit the RUL model on a run-to-failure log."""
    return _fit_rul_regressor(_build_training_examples(log), trees)


def train_life_model(
    spark: SparkSession,
    train_log: str,
    model: str,
    trees: BoostingConfig = RUL_GBT_PARAMS,
) -> JobResult:
    """Train the RUL model with fixed hyperparameters, save it and return its feature importances."""
    fitted_model = fit_life_model(read_log(spark, train_log), trees)
    save_model(spark, fitted_model, model)
    return log_and_build_result(
        feature_weights(spark, fitted_model), model_id=fitted_model.uid
    )


def run_train_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    labels: str,
    trees: BoostingConfig = RUL_GBT_PARAMS,
) -> JobResult:
    """Train the RUL model on run-to-failure logs and evaluate it on each test engine's last reading.

    The report contains the test RMSE, the test engine and label counts, and the trees as readable rules.
    """
    model, holdout = run_concurrently(
        spark,
        [
            partial(fit_life_model, read_log(spark, train_log), trees),
            partial(_load_holdout_set, spark, test_log, labels),
        ],
    )
    predictions_df = with_prediction(holdout.rows, model).select(
        "id", "cycle", LABEL, "prediction"
    )
    rules = describe_trees(tree_nodes(spark, model))
    return log_and_build_result(
        predictions_df, test_rmse=_rmse(predictions_df), **holdout.report, trees=rules
    )


def run_formula_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    labels: str,
    formula: str = FORMULA,
    trees: BoostingConfig = STUMP_GBT_PARAMS,
) -> JobResult:
    """Fit a ``rul`` model from an R-style formula over the log's columns and evaluate it against the ground truth.

    With decision stumps (one split per tree) the model is additive: a sum of one function per term.
    """
    if formula.partition("~")[0].strip() != LABEL:
        raise ValueError(
            f"The ground truth can only test a model of {LABEL}, which {formula!r} is not."
        )
    log_df = read_log(spark, train_log)
    formula_stage, terms = fit_formula(log_df.withColumn(LABEL, lit(0.0)), formula)

    def fit_model() -> PipelineModel:
        return fit_boosted_regressor(
            _build_training_examples(log_df, terms), formula_stage, "label", trees
        )

    model, holdout = run_concurrently(
        spark, [fit_model, partial(_load_holdout_set, spark, test_log, labels, terms)]
    )
    predictions_df = with_prediction(holdout.rows, model, all_finite(terms)).select(
        "id", "cycle", LABEL, "prediction"
    )
    return log_and_build_result(
        predictions_df, test_rmse=_rmse(predictions_df), **holdout.report
    )


def run_tune_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    labels: str,
    model: str,
    grid: BoostingGrid = TUNING_GRID,
    n_folds: int = N_FOLDS,
    fits_at_once: int = MAX_PARALLEL_FITS,
) -> JobResult:
    """Run a cross-validated grid search for the RUL model, then refit, save and evaluate the best configuration.

    The result contains each configuration's cross-validated RMSE and, for the best one, the saved model's test RMSE.
    Each of the ``fits_at_once`` parallel fits caches its own predictions; fits on a fold share one copy of the examples.
    """
    # Load the test set first to fail fast on a bad path, before the long grid search.
    holdout = _load_holdout_set(spark, test_log, labels)
    readings_df = training_readings(read_log(spark, train_log))
    examples_df = build_training_examples(
        assign_folds(readings_df, n_folds),
        [*FEATURES, LABEL, "fold"],
        min(fits_at_once, n_folds),
    )
    configs = grid.settings(RUL_GBT_PARAMS)
    encoder = FeatureEncoder(FEATURES)
    fold_errors = boosting_fold_errors(
        examples_df, encoder, LABEL, configs, n_folds, fits_at_once
    )
    best_config = lowest_mean(fold_errors)
    mean_errors = {config: mean_score(errors) for config, errors in fold_errors.items()}
    save_model(
        spark,
        fit_on_cells(
            build_training_examples(readings_df, [*FEATURES, LABEL]),
            encoder,
            LABEL,
            best_config,
        ),
        model,
    )

    test_rmse = _rmse(with_prediction(holdout.rows, load_model(spark, model)))
    rows = [
        (
            config.n_trees,
            config.max_depth,
            config.step_size,
            cv_rmse,
            config == best_config,
            test_rmse if config == best_config else None,
        )
        for config, cv_rmse in mean_errors.items()
    ]
    schema = "n_trees int, max_depth int, step_size double, cv_rmse double, is_best boolean, test_rmse double"
    return log_and_build_result(
        create_local_dataframe(spark, rows, schema),
        n_trees=best_config.n_trees,
        max_depth=best_config.max_depth,
        step_size=best_config.step_size,
        test_rmse=test_rmse,
        **holdout.report,
    )


def run_publish_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    model: str,
    trees: BoostingConfig = RUL_GBT_PARAMS,
) -> JobResult:
    """Publish the RUL model so any Spark application can load it, then score a sensor log with the published copy."""
    assembler = VectorAssembler(
        inputCols=FEATURES, outputCol="features", handleInvalid="keep"
    )
    publish_model(
        spark,
        fit_boosted_regressor(
            _build_training_examples(read_log(spark, train_log)),
            assembler,
            LABEL,
            trees,
        ),
        model,
    )
    return score_with_published_model(spark, model, test_log)


def score_with_published_model(
    spark: SparkSession, model: str, test_log: str
) -> JobResult:
    """Predict RUL for every reading with finite features, using only a published model."""
    published_model = PipelineModel.load(model)
    predictions_df = published_model.transform(
        read_log(spark, test_log).filter(is_valid_reading())
    )
    return log_and_build_result(
        predictions_df.select("id", *FEATURES, "prediction"),
        model_id=published_model.uid,
    )


def _select_log_columns(log: DataFrame, features: Sequence[str]) -> DataFrame:
    return log.select(*dict.fromkeys(["id", "cycle", *features]))


def _build_training_examples(
    log: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    return build_training_examples(training_readings(log, features), [*features, LABEL])


def _fit_rul_regressor(examples: DataFrame, trees: BoostingConfig) -> PipelineModel:
    return fit_boosted_regressor(examples, FeatureEncoder(FEATURES), LABEL, trees)


def _load_holdout_set(
    spark: SparkSession, test_log: str, labels: str, features: Sequence[str] = FEATURES
) -> JobResult:
    return holdout_set(_select_log_columns(read_log(spark, test_log), features), labels)


def _rmse(predictions_df: DataFrame) -> float | None:
    return predictions_df.agg(rmse(LABEL, "prediction")).first()[0]


def _input_paths(tables: str) -> tuple[str, str, str]:
    return train_log_path(tables), holdout_log_path(tables), labels_path(tables)


def train_job_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the test predictions from :func:`run_train_job`."""
    return run_train_job(spark, *_input_paths(tables)).rows


def formula_job_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the test predictions from :func:`run_formula_job`."""
    return run_formula_job(spark, *_input_paths(tables)).rows


def tune_job_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the RMSE of each configuration from :func:`run_tune_job`."""
    return run_tune_job(
        spark, *_input_paths(tables), scratch_path(spark, "life-model")
    ).rows


def published_model_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predictions from :func:`run_publish_job`."""
    return run_publish_job(
        spark,
        train_log_path(tables),
        holdout_log_path(tables),
        scratch_path(spark, "life"),
    ).rows


def formula_features(
    spark: SparkSession, tables: str, formula: str = FORMULA
) -> DataFrame:
    """Return the formula's label and feature vector for each training reading whose terms are all finite."""
    labelled_df = with_remaining_life(read_stored_train_log(spark, tables))
    formula_stage, terms = fit_formula(labelled_df, formula)
    features_df = formula_stage.transform(labelled_df.filter(all_finite(terms)))
    return features_df.select(
        "id", "cycle", vector_to_array(col("features")).alias("features"), "label"
    )


def rul_model_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Return every tree node of the RUL model; a reading's prediction is the sum of the leaf values it reaches.

    The trees are also logged as readable rules.
    """
    nodes = tree_nodes(spark, fit_life_model(read_stored_train_log(spark, tables)))
    logger.info("%s", describe_trees(nodes))
    return node_table(spark, nodes).select(
        "tree_no", "node_id", "feature", "threshold", "leaf_value"
    )


def boosting_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training and test RMSE after each boosting iteration, to help choose the number of trees."""
    examples_df = _build_training_examples(read_stored_train_log(spark, tables))
    model, test_df = run_concurrently(
        spark,
        [
            partial(_fit_rul_regressor, examples_df, RUL_GBT_PARAMS),
            partial(holdout_labels, spark, tables),
        ],
    )
    train_errors = rmse_by_tree_count(examples_df, model)
    test_errors = rmse_by_tree_count(
        test_df.filter(all_finite([*FEATURES, LABEL])), model
    )
    rows = zip(range(1, len(train_errors) + 1), train_errors, test_errors)
    return create_local_dataframe(
        spark, rows, "n_trees int, train_rmse double, test_rmse double"
    )
