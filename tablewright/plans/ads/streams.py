"""Streaming jobs for click-through rate aggregation and impression scoring."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.store import load_model
from tablewright.operators.rates import rate_by
from tablewright.plans.ads.impressions import (
    IMPRESSION_FILE_LAYOUT,
    LABEL,
    deliveries_path,
    log_path,
)
from tablewright.plans.ads.model import score_impressions, train_click_model
from tablewright.plans.results import JobResult
from tablewright.sources.records import stream_records
from tablewright.streaming.sinks import append_rows, upsert_aggregate
from tablewright.streaming.tables import N_BUCKETS, KeyedTable
from tablewright.workspace import scratch_path


def track_ctr(
    spark: SparkSession,
    feed: str,
    target: str,
    table: str | None = None,
    n_buckets: int = N_BUCKETS,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Upsert the click-through rate per hourly timestamp and banner position as impressions arrive.

    No watermark is set, so late impressions always count towards their event-time hour.
    """
    impressions = stream_records(spark, feed, IMPRESSION_FILE_LAYOUT, files_per_batch)
    keys = ["hour", "banner_pos"]
    ctr_df = rate_by(impressions, keys, LABEL, "ctr", per="banner_pos")
    target_table = KeyedTable(spark, target, ctr_df.schema, keys, table, n_buckets)
    return JobResult(upsert_aggregate(ctr_df, target_table, poll_seconds))


def score_impression_feed(
    spark: SparkSession,
    model: str,
    feed: str,
    target: str,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> JobResult:
    """Score incoming impression files with a saved click model and append the scores to the target table."""
    scored_df = score_impressions(
        stream_records(spark, feed, IMPRESSION_FILE_LAYOUT, files_per_batch),
        load_model(spark, model),
    )
    return JobResult(append_rows(scored_df, target, poll_seconds=poll_seconds))


def streamed_ctr(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the full log through :func:`track_ctr` and return the output table."""
    return track_ctr(spark, log_path(tables), scratch_path(spark, "ctr")).rows


def streamed_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a model on the stored log and score all deliveries with :func:`score_impression_feed`."""
    model_path = scratch_path(spark, "click-model")
    train_click_model(spark, log_path(tables), model_path)
    return score_impression_feed(
        spark, model_path, deliveries_path(tables), scratch_path(spark, "click-scores")
    ).rows
