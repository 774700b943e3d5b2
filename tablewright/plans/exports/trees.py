"""Inspection of a saved tree model's decision rules and feature importances."""

from pyspark.sql import SparkSession

from tablewright.ml.explain import (
    describe_trees,
    feature_weights,
    node_table,
    tree_nodes,
)
from tablewright.ml.store import load_model
from tablewright.plans.results import JobResult, collect_records, log_and_build_result


def describe_model(spark: SparkSession, model: str) -> JobResult:
    """Describe a saved click, churn or remaining useful life model.

    The result lists the tree nodes. The report contains the feature importances and the trees as readable rules.
    """
    saved_model = load_model(spark, model)
    nodes = tree_nodes(spark, saved_model)
    importances = collect_records(
        feature_weights(spark, saved_model).select("feature", "weight")
    )
    return log_and_build_result(
        node_table(spark, nodes),
        model_id=saved_model.uid,
        feature_weights=importances,
        trees=describe_trees(nodes),
    )
