"""Multinomial logistic regression that predicts a flower's class from its measurements."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.logistic import (
    coefficient_table,
    fit_multinomial,
    regularisation_path,
)
from tablewright.ml.scoring import with_class
from tablewright.operators.metrics import accuracy, class_report, confusion_matrix
from tablewright.operators.splitting import exact_split, random_split
from tablewright.plans.flowers.measurements import (
    FLOWER_FILE_LAYOUT,
    LABEL,
    MEASUREMENTS,
    measurement_files_path,
    read_stored_flowers,
    filter_valid_flowers,
)
from tablewright.plans.results import JobResult, collect_records, log_and_build_result
from tablewright.sources.records import read_records
from tablewright.sources.tables import table_path
from tablewright.workspace import cut_lineage

RIDGE_PENALTY = 1.0
PATH_STRENGTHS = (0.001, 0.01, 0.1, 1.0)
PATH_L1_SHARE = 0.2


def run_logistic_job(spark: SparkSession, measurements: str) -> JobResult:
    """Load measurement files, fit an unregularised model on 70% of the rows and evaluate it on the rest.

    The result contains a prediction for every valid row. The report contains the coefficients and the test accuracy.
    """
    split_df = cut_lineage(
        random_split(
            filter_valid_flowers(read_records(spark, measurements, FLOWER_FILE_LAYOUT)),
            separate_copies=True,
        )
    )
    model = fit_multinomial(split_df.filter("NOT is_test"), MEASUREMENTS, LABEL)
    predictions_df = with_class(split_df, model)
    return log_and_build_result(
        predictions_df,
        coefficients=collect_records(coefficient_table(spark, model)),
        test_accuracy=_accuracy(predictions_df.filter("is_test")),
    )


def run_ridge_job(
    spark: SparkSession, measurements: str, penalty: float = RIDGE_PENALTY
) -> JobResult:
    """Load measurement files, fit an L2-regularised model and evaluate it on exactly 30% of the rows.

    The result contains a prediction for every valid row. The report contains the test accuracy, and the
    ``confusion_matrix`` and ``class_report`` tables hold per-class metrics for the test set.
    """
    split_df = exact_split(
        filter_valid_flowers(read_records(spark, measurements, FLOWER_FILE_LAYOUT))
    )
    model = fit_multinomial(
        split_df.filter("NOT is_test"), MEASUREMENTS, LABEL, penalty
    )
    predictions_df = with_class(split_df, model).drop("probability")
    test_df = predictions_df.filter("is_test")
    metric_tables = {
        "confusion_matrix": confusion_matrix(test_df, LABEL, "predicted_class"),
        "class_report": class_report(test_df, LABEL, "predicted_class"),
    }
    return replace(
        log_and_build_result(predictions_df, test_accuracy=_accuracy(test_df)),
        tables=metric_tables,
    )


def trace_penalty_path(
    spark: SparkSession,
    measurements: str,
    strengths: Sequence[float] = PATH_STRENGTHS,
    l1_share: float = PATH_L1_SHARE,
) -> JobResult:
    """Compute the elastic net regularisation path over the given strengths.

    The result contains the coefficients at each strength; a zero means the feature is unused for that class.
    """
    flowers_df = filter_valid_flowers(
        read_records(spark, measurements, FLOWER_FILE_LAYOUT)
    )
    return JobResult(
        regularisation_path(flowers_df, MEASUREMENTS, LABEL, strengths, l1_share)
    )


def _accuracy(predictions_df: DataFrame) -> float | None:
    return predictions_df.agg(accuracy(LABEL, "predicted_class")).first()[0]


def logistic_job_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predictions from :func:`run_logistic_job`."""
    return run_logistic_job(spark, measurement_files_path(tables)).rows


def ridge_job_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predictions from :func:`run_ridge_job`."""
    return run_ridge_job(spark, measurement_files_path(tables)).rows


def logistic_coefficients(
    spark: SparkSession, tables: str, penalty: float = 0.0
) -> DataFrame:
    """Fit on all valid stored rows, unregularised by default, and return the intercepts and coefficients."""
    flowers_df = filter_valid_flowers(read_stored_flowers(spark, tables))
    return coefficient_table(
        spark, fit_multinomial(flowers_df, MEASUREMENTS, LABEL, penalty)
    )


def ridge_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return :func:`logistic_coefficients` with L2 regularisation."""
    return logistic_coefficients(spark, tables, RIDGE_PENALTY)


def penalty_path_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coefficients from :func:`trace_penalty_path`, fitted on all valid stored rows."""
    return trace_penalty_path(spark, table_path(tables, "flowers")).rows
