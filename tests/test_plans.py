"""Test query plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from tablewright.plans.ads import analysis as ads_analysis
from tablewright.plans.ads.features import featurized_impressions
from tablewright.plans.churn import analysis as churn_analysis
from tablewright.plans.engines import labels, logs
from tablewright.plans.exports.weights import named_weights
from tests.support import get_executed_plan, settings


def get_scan_columns(df):
    """Return the columns read by each scan in the executed plan."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))
    return [re.findall(r"(\w+):", schema) for schema in schemas]


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (ads_analysis.ctr_by_hour, ["click", "hour"]),
        (ads_analysis.site_reach, ["click", "site_id", "device_id"]),
        (churn_analysis.drop_rate_approx_auc, ["call_drop_rate", "churn"]),
        (labels.holdout_history_labels, ["id", "cycle"]),
        (logs.engine_lifetimes, ["id", *logs.FEATURES]),
    ],
)
def test_unused_columns_are_pruned(spark, small_tables, query, columns):
    assert get_scan_columns(query(spark, small_tables)) == [columns]


def test_profiling_scans_each_column_once(spark, small_tables):
    scanned_columns = sum(
        get_scan_columns(ads_analysis.distinct_counts(spark, small_tables)), []
    )
    assert len(scanned_columns) == len(set(scanned_columns)) == 23


def test_label_filter_is_pushed_down(spark, small_tables):
    assert "PushedFilters: [In(churn, [0,1])" in get_executed_plan(
        churn_analysis.feature_auc(spark, small_tables)
    )


@pytest.mark.parametrize(
    "query",
    [
        featurized_impressions,
        ads_analysis.impressions_with_site_ctr,
        labels.training_labels,
        logs.feed_records,
        named_weights,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, small_tables, query):
    assert not re.search(
        r"\bExchange|EvalPython|MapIn", get_executed_plan(query(spark, small_tables))
    )
