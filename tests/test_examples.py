"""Test that training examples are distributed across partitions of bounded size."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from tablewright.ml.examples import build_training_examples
from tablewright.ml.learners import fit_boosted_classifier
from tablewright.plans.ads import model, streams
from tablewright.session import SHUFFLE_PARTITIONS_KEY, clone_session
from tablewright.workspace import CHECKPOINT_DIR_KEY, cut_lineage
from tests.support import assert_same_rows, get_executed_plan, settings


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def merge_plans(monkeypatch):
    """Capture the executed plan of each aggregation of rows into training examples."""
    plans = []

    def cut_lineage_spy(df):
        plans.append(get_executed_plan(df))
        return cut_lineage(df)

    monkeypatch.setattr("tablewright.ml.examples.cut_lineage", cut_lineage_spy)
    return plans


def get_shuffle_partition_counts(plan):
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return [
        int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
    ]


def test_wide_examples_have_bounded_partitions_with_one_core_per_fit(spark):
    df = spark.range(450_000).selectExpr(
        "id", *(f"id % {n} AS c{n}" for n in range(2, 13))
    )
    examples_df = build_training_examples(
        df, df.columns, fits_at_once=spark.sparkContext.defaultParallelism
    )
    sizes = get_partition_sizes(examples_df)
    assert sum(sizes) == 450_000
    assert max(sizes) * len(df.columns) <= 4_000_000


@pytest.mark.parametrize(
    "query",
    [model.click_feature_weights, model.delivery_scores, streams.streamed_scores],
)
def test_click_models_train_on_bounded_partitions(
    spark, small_tables, monkeypatch, query
):
    values_per_partition = []

    def fit_spy(examples, encoder, label, trees):
        values_per_partition.extend(
            size * (len(examples.columns) - 1) for size in get_partition_sizes(examples)
        )
        return fit_boosted_classifier(
            examples, encoder, label, replace(trees, n_trees=1, max_depth=1)
        )

    monkeypatch.setattr("tablewright.ml.examples._MAX_VALUES_PER_TASK", 6000)
    monkeypatch.setattr(model, "fit_boosted_classifier", fit_spy)
    assert not query(spark, small_tables).isEmpty()
    # Hash partitioning is only approximately even, so allow a margin above the limit.
    assert max(values_per_partition) < 7000 < sum(values_per_partition)


def test_low_shuffle_partitions_do_not_affect_aggregation_parallelism_or_output(
    spark, merge_plans
):
    df = spark.range(60_000).selectExpr(
        "nullif(id % 40000, 0) AS a", "string(nullif(id % 4, 0)) AS `b.c`"
    )
    expected_df = build_training_examples(df, df.columns)
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "1"}):
        examples_df = build_training_examples(df, df.columns)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"
    assert get_shuffle_partition_counts(merge_plans[-1]) == [
        expected_df.rdd.getNumPartitions()
    ]
    assert examples_df.sparkSession is spark
    assert examples_df.dtypes == expected_df.dtypes
    assert examples_df.rdd.glom().collect() == expected_df.rdd.glom().collect()


def test_heavily_duplicated_rows_are_aggregated_across_many_partitions(
    spark, merge_plans, monkeypatch
):
    monkeypatch.setattr(
        "tablewright.ml.examples._MAX_VALUES_PER_MERGE", 1000, raising=False
    )
    df = spark.range(20_000).selectExpr(
        "array(0D, -0D, double('NaN'), NULL)[int(id % 4)] AS a"
    )
    examples_df = build_training_examples(df, ["a"])
    assert get_shuffle_partition_counts(merge_plans[0]) == [20]
    assert "partial_count" in merge_plans[0].rpartition("Exchange")[2]
    assert_same_rows(
        examples_df.collect(), [(0.0, 10_000), (float("nan"), 5000), (None, 5000)]
    )


def test_cloned_session_inherits_application_config(spark, tmp_path):
    parent_session = spark.newSession()
    with settings(
        parent_session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        parent_session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert clone_session(parent_session).conf.get(CHECKPOINT_DIR_KEY) == str(tmp_path)


@pytest.mark.parametrize("query", [model.delivery_scores, streams.streamed_scores])
def test_click_models_aggregate_and_train_with_same_partition_count(
    spark, small_tables, merge_plans, monkeypatch, query
):
    partition_counts = []

    def fit_spy(examples, encoder, label, trees):
        partition_counts.append(len(get_partition_sizes(examples)))
        return fit_boosted_classifier(
            examples, encoder, label, replace(trees, n_trees=1, max_depth=1)
        )

    monkeypatch.setattr("tablewright.ml.examples._MAX_VALUES_PER_TASK", 1000)
    monkeypatch.setattr(model, "fit_boosted_classifier", fit_spy)
    assert not query(spark, small_tables).isEmpty()
    assert get_shuffle_partition_counts(merge_plans[0]) == partition_counts
    assert partition_counts[0] > int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
