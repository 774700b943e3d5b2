"""Test skew-safe joins, global row numbering and the per-entity operators built on them."""

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tablewright.operators.joins import BROADCAST_CONFIG_KEY, lookup_join
from tablewright.operators.lifecycle import last_observations
from tablewright.operators.ordering import add_row_numbers, join_by_position, sort_rows
from tablewright.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, get_executed_plan, settings

MANY_SHUFFLE_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(0, 90_000, numPartitions=32).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "method"), [("-1", "SortMergeJoin"), ("10000", "ShuffledHashJoin")]
)
def test_salted_lookup_join_matches_plain_join(spark, skewed, limit, method, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS fact")
    with settings(spark, {BROADCAST_CONFIG_KEY: limit}):
        joined_df = lookup_join(skewed, lookup_df, "key", how)
    assert method in get_executed_plan(joined_df)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


def test_hot_keys_are_spread_across_partitions(spark, skewed, no_broadcast):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS fact")
    with settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        assert (
            get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.33
        )
        assert (
            get_largest_partition_fraction(
                lookup_join(skewed, lookup_df, "key", "left")
            )
            < 0.15
        )


def test_lookup_table_is_broadcast_only_within_threshold(spark, skewed):
    small_df, medium_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"repeat('x', {n}) AS text")
        for n in (1, 10_000, 100_000)
    )
    with settings(spark, {BROADCAST_CONFIG_KEY: "50000"}):
        assert "Exchange hashpartitioning" not in get_executed_plan(
            lookup_join(skewed, small_df, "key")
        )
        assert "ShuffledHashJoin" in get_executed_plan(
            lookup_join(skewed, medium_df, "key")
        )
        assert "SortMergeJoin" in get_executed_plan(
            lookup_join(skewed, large_df, "key")
        )


def test_row_numbers_are_global_across_range_partitions(spark):
    unsorted_df = spark.range(20_000).selectExpr("id * 7919 % 20000 AS value")
    with settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        numbered_df = add_row_numbers(unsorted_df, [desc("value")], "place")
        assert get_largest_partition_fraction(numbered_df) < 0.1
    assert_same_rows(
        numbered_df.collect(), [(value, 20_000 - value) for value in range(20_000)]
    )


def test_sort_spreads_duplicate_keys_across_partitions(spark, skewed):
    with settings(spark, MANY_SHUFFLE_PARTITIONS_CONF):
        sorted_df = sort_rows(skewed.select("key").dropna(), ["key"])
        assert get_largest_partition_fraction(sorted_df) < 0.1
        keys = [row.key for row in sorted_df.collect()]
    assert len(keys) == 60_000 and keys == sorted(keys)


def test_join_by_position_drops_unmatched_rows_and_returns_input_counts(spark):
    ids_df = create_local_dataframe(spark, [(30,), (4,), (100,)], "id int")
    labels_df = create_local_dataframe(
        spark, [(2, "second"), (1, "first")], "line int, label string"
    )
    joined_df, n_ids, n_labels = join_by_position(ids_df, ["id"], labels_df, ["line"])
    assert_same_rows(
        joined_df.select("id", "label").collect(), [(4, "first"), (30, "second")]
    )
    assert (n_ids, n_labels) == (3, 2)


def test_last_observations_keep_ties_unless_disabled(spark):
    rows = [(1, 1, "z"), (1, 2, "b"), (1, 2, "c"), (None, 3, "d"), (2, None, "e")]
    log_df = create_local_dataframe(spark, rows, "id int, cycle int, v string")
    assert_same_rows(last_observations(log_df).collect(), [(1, 2, "b"), (1, 2, "c")])
    assert_same_rows(
        last_observations(log_df, keep_ties=False).collect(), [(1, 2, "c")]
    )
