"""Baseline metrics for a rule-based classifier that uses only petal length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.functions.numbers import all_finite
from tablewright.operators.metrics import class_report, confusion_matrix
from tablewright.plans.flowers.measurements import LABEL, read_stored_flowers


def with_petal_rule_prediction(flowers_df: DataFrame) -> DataFrame:
    """Keep rows with a finite petal length and add ``predicted_class`` from fixed length thresholds."""
    petal_length = col("petal_length")
    predicted_class = (
        when(petal_length < 3, "dune_white")
        .when(petal_length < 4.75, "marsh_blue")
        .otherwise("hill_gold")
    )
    return flowers_df.filter(all_finite(["petal_length"])).withColumn(
        "predicted_class", predicted_class
    )


def petal_rule_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the confusion matrix for the petal-length rule, including zero-count cells."""
    return confusion_matrix(
        with_petal_rule_prediction(read_stored_flowers(spark, tables)),
        LABEL,
        "predicted_class",
    )


def petal_rule_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-class and averaged precision, recall, F1 and support for the petal-length rule."""
    return class_report(
        with_petal_rule_prediction(read_stored_flowers(spark, tables)),
        LABEL,
        "predicted_class",
    )
