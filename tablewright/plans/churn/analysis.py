"""Exploratory analysis of subscriber extracts: column roles, churn rates and univariate predictors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.functions.numbers import safe_divide
from tablewright.operators.categories import category_counts
from tablewright.operators.cleaning import deduplicate_rows
from tablewright.operators.metrics import binary_outcomes
from tablewright.operators.profiling import (
    distinct_profile,
    fill_missing_profile_rows,
    melt,
)
from tablewright.operators.roc import approx_area_under_roc, area_under_roc, is_labelled
from tablewright.plans.churn.extracts import (
    ID,
    LABEL,
    PERIOD_COLUMNS,
    categorical_features,
    cleaned_subscribers,
    numeric_features,
    read_stored_subscribers,
)
from tablewright.plans.churn.model import CHURN_TREE


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each column's role, missing and distinct counts, and whether its category count exceeds ``max_bins``."""
    subscribers = deduplicate_rows(read_stored_subscribers(spark, tables)).drop(
        *PERIOD_COLUMNS
    )
    name = col("column_name")
    is_string = col("data_type") == "string"
    role = (
        when(name == ID, "id")
        .when(name == LABEL, "label")
        .when(is_string, "categorical")
        .otherwise("numeric")
    )
    return distinct_profile(subscribers, subscribers.columns).select(
        name,
        role.alias("column_role"),
        "n_missing",
        "n_distinct",
        (is_string & (col("n_distinct") > CHURN_TREE.max_bins)).alias(
            "too_many_categories"
        ),
    )


def churn_rate_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the churn rate per category, including null, for each string column in the cleaned extracts."""
    subscribers = cleaned_subscribers(spark, tables).filter(is_labelled(LABEL))
    counts = category_counts(
        subscribers, categorical_features(subscribers), sums=[LABEL], count_null=True
    )
    return counts.withColumnRenamed("churn_sum", "n_churned").withColumn(
        "churn_rate", safe_divide("n_churned", "n_rows")
    )


def feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature. An AUC below 0.5 means lower values predict churn."""
    subscribers = read_stored_subscribers(spark, tables).filter(is_labelled(LABEL))
    feature_columns = numeric_features(subscribers)
    auc_df = area_under_roc(
        melt(subscribers, feature_columns, "double"), "value", LABEL, by=["column_name"]
    )
    return fill_missing_profile_rows(
        auc_df, feature_columns, zero=["n_positive", "n_negative"]
    )


def drop_rate_approx_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate the ROC AUC of the call drop rate to within 0.005, without ranking its mostly unique values."""
    return approx_area_under_roc(
        read_stored_subscribers(spark, tables), "call_drop_rate", LABEL
    )


def complaint_rule_metrics(
    spark: SparkSession, tables: str, min_complaints: int = 2
) -> DataFrame:
    """Evaluate a rule that predicts churn for subscribers with at least ``min_complaints`` complaints."""
    prediction = when(col("complaints") >= min_complaints, 1).otherwise(0)
    return binary_outcomes(
        read_stored_subscribers(spark, tables).withColumn("prediction", prediction),
        LABEL,
        "prediction",
    )
