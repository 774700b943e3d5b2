"""Remaining useful life (RUL) labels: derived from run-to-failure logs, or read from label files for test engines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from tablewright.operators.joins import lookup_join
from tablewright.operators.lifecycle import (
    cycles_to_last,
    label_by_position,
    last_cycles,
    last_observations,
    with_remaining_life,
)
from tablewright.operators.metrics import rmse
from tablewright.operators.ordering import sort_rows
from tablewright.operators.profiling import correlation_profile
from tablewright.plans.engines.logs import (
    CHANNELS,
    FEATURES,
    FILE_ORDER,
    LABEL,
    labels_path,
    read_labels,
    read_stored_holdout_log,
    read_stored_train_log,
)
from tablewright.plans.results import JobResult
from tablewright.workspace import cut_lineage

logger = logging.getLogger(__name__)


def with_ground_truth(readings: DataFrame, labels_location: str) -> JobResult:
    """Join each test reading to its engine's ``last_cycle`` and the ground-truth ``rul`` at that cycle.

    Label files have no IDs, so the k-th label is matched to the k-th smallest engine ID. If the counts differ,
    unmatched engines or labels are dropped and a warning is logged, since labels after a gap may be misaligned.
    """
    engine_labels, n_engines, n_labels = label_by_position(
        readings, read_labels(readings.sparkSession, labels_location), FILE_ORDER
    )
    if n_engines != n_labels:
        logger.warning(
            "%s has %d labels for %d test engines.",
            labels_location,
            n_labels,
            n_engines,
        )
    return JobResult(
        lookup_join(readings, engine_labels, "id"),
        {"n_test_engines": n_engines, "n_labels": n_labels},
    )


def holdout_set(readings: DataFrame, labels_location: str) -> JobResult:
    """Label readings with :func:`with_ground_truth` and filter to each engine's last cycle, keeping ties."""
    result = with_ground_truth(readings, labels_location)
    return JobResult(
        cut_lineage(result.rows.filter("cycle = last_cycle").drop("last_cycle")),
        result.report,
    )


def holdout_history(readings: DataFrame, labels_location: str) -> JobResult:
    """Label readings with :func:`with_ground_truth` and compute the ``rul`` at each reading's cycle."""
    result = with_ground_truth(readings, labels_location)
    history_df = result.rows.withColumn(LABEL, cycles_to_last() + col(LABEL))
    return JobResult(history_df.drop("last_cycle"), result.report)


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each reading in the run-to-failure log with the number of cycles until its engine fails."""
    return with_remaining_life(
        read_stored_train_log(spark, tables).select("id", *FEATURES)
    )


def sensor_rul_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each channel's correlation with RUL for feature selection."""
    return correlation_profile(
        with_remaining_life(read_stored_train_log(spark, tables)), CHANNELS, LABEL
    )


def last_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each test engine's last-cycle readings, sorted by ascending ID."""
    return sort_rows(
        last_observations(
            read_stored_holdout_log(spark, tables).select("id", *FEATURES)
        ),
        ["id"],
    )


def holdout_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Build the test set from each test engine's last-cycle readings and ground-truth RUL."""
    return holdout_set(
        read_stored_holdout_log(spark, tables).select("id", *FEATURES),
        labels_path(tables),
    ).rows


def holdout_history_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Derive RUL labels for each test engine's full history, so a model can be evaluated at every cycle."""
    return holdout_history(
        read_stored_holdout_log(spark, tables), labels_path(tables)
    ).rows.select("id", "cycle", LABEL)


def mean_life_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the test RMSE of a baseline that assumes every engine lasts the training set's mean lifetime."""
    mean_life = (
        last_cycles(read_stored_train_log(spark, tables))
        .agg(avg("last_cycle"))
        .first()[0]
    )
    mean_life_col = lit(mean_life).cast("double")
    test_df = with_ground_truth(
        read_stored_holdout_log(spark, tables), labels_path(tables)
    ).rows.filter("cycle = last_cycle")
    return test_df.withColumn("prediction", mean_life_col - col("cycle")).agg(
        mean_life_col.alias("mean_life"),
        count(LABEL).alias("n_rows"),
        rmse(LABEL, "prediction").alias("rmse"),
    )
