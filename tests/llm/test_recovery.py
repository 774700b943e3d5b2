"""Tests that query results are recomputed identically after executor loss."""

import pytest

from tablewright.llm import queries
from tests.support import assert_same_rows


def audited_chats(spark, folder):
    return queries.chat_audit(queries.read(spark, folder, "conversations"))


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks. In local mode, the only executor shares the driver's ID."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


@pytest.mark.parametrize(
    "query",
    [
        audited_chats,
        queries.main_texts,
        queries.simhash_classes,
        queries.quality_scores,
        queries.url_verdicts,
        queries.repeated_substring_report,
        queries.nearest_neighbours,
        queries.texts_without_repeated_chunks,
        queries.contamination_report,
        queries.packed_documents,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, small_tables, query):
    result_df = query(spark, small_tables)
    original_rows = result_df.collect()
    simulate_executor_loss(spark)
    assert original_rows
    assert_same_rows(result_df.collect(), original_rows)


def test_simulated_executor_loss_reruns_completed_stages(spark):
    timestamp_df = (
        spark.range(1)
        .selectExpr("java_method('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    original_rows = timestamp_df.collect()
    assert timestamp_df.collect() == original_rows
    simulate_executor_loss(spark)
    assert timestamp_df.collect() != original_rows
