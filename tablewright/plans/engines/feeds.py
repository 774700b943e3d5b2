"""Streaming jobs that maintain sensor reading tables, handling late and out-of-order data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import LongType, StructField, StructType

from tablewright.operators.lifecycle import last_observations, with_remaining_life
from tablewright.plans.engines.logs import (
    FEATURES,
    LABEL,
    READING_SCHEMA,
    SENSOR_FILE_LAYOUT,
    feed_path,
    holdout_log_path,
    is_valid_reading,
    train_log_path,
)
from tablewright.plans.results import JobResult
from tablewright.sources.lines import stream_body_lines
from tablewright.sources.records import parse_records, stream_records
from tablewright.streaming.sinks import (
    append_deduplicated,
    append_rows,
    upsert_with_merge,
)
from tablewright.streaming.tables import N_BUCKETS, KeyedTable
from tablewright.workspace import scratch_path


def ingest_feed(
    spark: SparkSession,
    feed: str,
    target: str,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Ingest incoming sensor files into a table, quarantining readings that lack an engine ID or cannot be scored.

    The table is partitioned into ``status=accepted``, which is returned, and ``status=quarantined``, which also stores
    the ``reason`` and raw ``line``. Both are written in a single commit, so each record is in exactly one partition.
    """
    lines = stream_body_lines(spark, feed, SENSOR_FILE_LAYOUT.header, files_per_batch)
    reason = (
        when(isnull("id"), "no_id")
        .when(isnull("cycle"), "no_cycle")
        .when(~is_valid_reading(), "bad_sensor")
    )
    records = parse_records(
        lines, SENSOR_FILE_LAYOUT, keep=["file_name", "line"]
    ).withColumn("reason", reason)
    is_invalid = col("reason").isNotNull()
    validated_df = records.withColumns(
        {
            "line": when(is_invalid, col("line")),
            "status": when(is_invalid, "quarantined").otherwise("accepted"),
        }
    )
    ingested_df = append_rows(validated_df, target, ["status"], poll_seconds)
    return JobResult(
        ingested_df.filter("status = 'accepted'").select(*READING_SCHEMA.names)
    )


def drop_resent_readings(
    spark: SparkSession,
    feed: str,
    target: str,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Append readings to the target table, dropping duplicates regardless of how late they arrive."""
    readings = stream_records(spark, feed, SENSOR_FILE_LAYOUT, files_per_batch)
    return JobResult(append_deduplicated(readings, target, poll_seconds))


def track_last_readings(
    spark: SparkSession,
    feed: str,
    target: str,
    table: str | None = None,
    n_buckets: int = N_BUCKETS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Upsert the readings from each engine's latest cycle into the target table, keeping ties."""
    readings = stream_records(spark, feed, SENSOR_FILE_LAYOUT, files_per_batch).select(
        "id", *FEATURES
    )
    target_table = KeyedTable(spark, target, readings.schema, ["id"], table, n_buckets)
    return JobResult(
        upsert_with_merge(readings, target_table, last_observations, poll_seconds)
    )


def track_training_labels(
    spark: SparkSession,
    feed: str,
    target: str,
    table: str | None = None,
    n_buckets: int = N_BUCKETS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Maintain the labelled training table, recomputing an engine's existing labels when new readings arrive."""
    readings = stream_records(spark, feed, SENSOR_FILE_LAYOUT, files_per_batch).select(
        "id", *FEATURES
    )
    schema = StructType([*readings.schema, StructField(LABEL, LongType())])
    target_table = KeyedTable(spark, target, schema, ["id"], table, n_buckets)
    return JobResult(
        upsert_with_merge(readings, target_table, with_remaining_life, poll_seconds)
    )


def ingested_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the full feed through :func:`ingest_feed` and return the accepted readings."""
    return ingest_feed(spark, feed_path(tables), scratch_path(spark, "readings")).rows


def streamed_distinct_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the holdout log through :func:`drop_resent_readings` and return the output table."""
    return drop_resent_readings(
        spark, holdout_log_path(tables), scratch_path(spark, "distinct-readings")
    ).rows


def streamed_last_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the full feed through :func:`track_last_readings` and return the output table."""
    return track_last_readings(
        spark, feed_path(tables), scratch_path(spark, "last-readings")
    ).rows


def streamed_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the run-to-failure log through :func:`track_training_labels` and return the output table."""
    return track_training_labels(
        spark, train_log_path(tables), scratch_path(spark, "training-labels")
    ).rows
