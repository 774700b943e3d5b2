"""Streaming inference and test-set evaluation with the saved remaining useful life (RUL) model."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct

from tablewright.ml.learners import BoostingConfig
from tablewright.ml.scoring import with_prediction
from tablewright.ml.store import load_model
from tablewright.operators.metrics import errors_by_band
from tablewright.plans.engines.labels import holdout_history
from tablewright.plans.engines.logs import (
    LABEL,
    SENSOR_FILE_LAYOUT,
    feed_path,
    holdout_log_path,
    is_valid_reading,
    labels_path,
    read_log,
    train_log_path,
)
from tablewright.plans.engines.model import RUL_GBT_PARAMS, train_life_model
from tablewright.plans.results import JobResult, log_and_build_result
from tablewright.sources.records import stream_records
from tablewright.streaming.sinks import append_to_named_table, upsert_aggregate
from tablewright.streaming.tables import N_BUCKETS, KeyedTable
from tablewright.workspace import scratch_path

PREDICTION_TABLE = "life_predictions"

# A fast-to-train configuration from the tuning grid, for queries that have no saved model to load.
SMALL_GBT_PARAMS = replace(RUL_GBT_PARAMS, n_trees=10, step_size=0.2)


def score_feed(
    spark: SparkSession,
    model: str,
    feed: str,
    target: str,
    table: str = PREDICTION_TABLE,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Predict RUL for every reading as sensor files arrive and append the results to a catalog table.

    An invalid reading gets a null prediction and never fails the stream. ``model_id`` records which model scored a row.
    """
    saved_model = load_model(spark, model)
    predictions_df = with_prediction(
        stream_records(spark, feed, SENSOR_FILE_LAYOUT, files_per_batch), saved_model
    )
    output_df = predictions_df.select(
        "id", "cycle", "prediction", lit(saved_model.uid).alias("model_id")
    )
    return log_and_build_result(
        append_to_named_table(output_df, table, target, poll_seconds),
        table=table,
        model_id=saved_model.uid,
    )


def refresh_model(
    spark: SparkSession,
    train_log: str,
    model: str,
    feed: str,
    target: str,
    table: str = PREDICTION_TABLE,
    trees: BoostingConfig = RUL_GBT_PARAMS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Retrain and replace the saved model, then resume the stopped scoring stream with the new model.

    Files that were already scored are not reprocessed. If training fails, the old model stays in place.
    """
    train_life_model(spark, train_log, model, trees)
    return score_feed(spark, model, feed, target, table, files_per_batch, poll_seconds)


def track_fleet(
    spark: SparkSession,
    model: str,
    feed: str,
    target: str,
    table: str | None = None,
    n_buckets: int = N_BUCKETS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Upsert each engine's RUL prediction at its highest cycle, breaking ties by the lowest prediction."""
    readings_df = stream_records(
        spark, feed, SENSOR_FILE_LAYOUT, files_per_batch
    ).filter(isnotnull("id") & is_valid_reading())
    latest_estimate = F.max(struct("cycle", (-col("prediction")).alias("caution")))
    fleet_df = (
        with_prediction(readings_df, load_model(spark, model))
        .groupBy("id")
        .agg(count("*").alias("n_readings"), latest_estimate.alias("latest"))
        .selectExpr(
            "id",
            "n_readings",
            "latest.cycle AS last_cycle",
            "-latest.caution AS prediction",
        )
    )
    target_table = KeyedTable(spark, target, fleet_df.schema, ["id"], table, n_buckets)
    return JobResult(upsert_aggregate(fleet_df, target_table, poll_seconds))


def engine_predictions(
    spark: SparkSession, engine_id: int, table: str = PREDICTION_TABLE
) -> DataFrame:
    """Return one engine's cycles and predictions so far from the table written by :func:`score_feed`."""
    spark.catalog.refreshTable(table)
    return spark.sql(
        "SELECT cycle, prediction FROM IDENTIFIER(:table) WHERE id = :engine_id",
        args={"table": table, "engine_id": engine_id},
    )


def assess_by_horizon(
    spark: SparkSession, model: str, test_log: str, labels: str, band_width: int = 25
) -> JobResult:
    """Evaluate the saved model on every cycle of the test engines, binning errors by true RUL.

    A single overall metric hides what matters for maintenance: whether the model overestimates RUL close to failure.
    """
    history = holdout_history(read_log(spark, test_log), labels)
    predictions_df = with_prediction(history.rows, load_model(spark, model))
    return JobResult(
        errors_by_band(predictions_df, LABEL, "prediction", band_width).orderBy(
            "band_start"
        ),
        history.report,
    )


def _fit_and_save_small_model(spark: SparkSession, tables: str) -> str:
    model_path = scratch_path(spark, "life-model")
    train_life_model(spark, train_log_path(tables), model_path, SMALL_GBT_PARAMS)
    return model_path


def _score_whole_feed(spark: SparkSession, tables: str) -> JobResult:
    target_path = scratch_path(spark, "life-predictions")
    table_name = f"{PREDICTION_TABLE}_{uuid.uuid4().hex}"
    return score_feed(
        spark,
        _fit_and_save_small_model(spark, tables),
        feed_path(tables),
        target_path,
        table_name,
    )


def streamed_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predictions from :func:`score_feed` for the entire feed."""
    return _score_whole_feed(spark, tables).rows.drop("model_id")


def streamed_engine_predictions(
    spark: SparkSession, tables: str, engine_id: int = 42
) -> DataFrame:
    """Return one engine's streamed predictions by cycle; they should decrease as the engine ages."""
    return engine_predictions(
        spark, engine_id, _score_whole_feed(spark, tables).report["table"]
    )


def streamed_fleet_table(spark: SparkSession, tables: str) -> DataFrame:
    """Return the table maintained by :func:`track_fleet` after processing the entire feed."""
    return track_fleet(
        spark,
        _fit_and_save_small_model(spark, tables),
        feed_path(tables),
        scratch_path(spark, "fleet"),
    ).rows


def errors_by_horizon(spark: SparkSession, tables: str) -> DataFrame:
    """Return the binned errors from :func:`assess_by_horizon` for the full-size RUL model."""
    model_path = scratch_path(spark, "life-model")
    train_life_model(spark, train_log_path(tables), model_path)
    return assess_by_horizon(
        spark, model_path, holdout_log_path(tables), labels_path(tables)
    ).rows
