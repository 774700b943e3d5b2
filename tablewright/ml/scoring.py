"""Scoring with a fitted model. The ``with_`` functions preserve every row, need no shuffle and support streaming."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, col, lit, when

from tablewright.functions.names import quoted
from tablewright.functions.numbers import all_finite
from tablewright.ml.examples import WEIGHT


def with_probability(
    df: DataFrame, model: PipelineModel, output_col: str = "score"
) -> DataFrame:
    """Add a binary model's probability of label 1."""
    is_classifier = model.stages[-1].hasParam("probabilityCol")
    probability = (
        vector_to_array(col("probability"))[1] if is_classifier else col("prediction")
    )
    return model.transform(df).select(
        *map(quoted, df.columns), probability.alias(output_col)
    )


def hard_prediction(score_col: str = "score") -> Column:
    """Return a ``prediction`` column that is 1 where the probability exceeds 0.5, otherwise 0."""
    return (col(score_col) > 0.5).cast("int").alias("prediction")


def with_prediction(
    df: DataFrame, model: PipelineModel, is_valid: Column | None = None
) -> DataFrame:
    """Add the model's ``prediction``, which is null for rows that do not satisfy ``is_valid``.

    By default a row is valid if all the model's numeric features are finite.
    """
    if is_valid is None:
        is_valid = all_finite(model.stages[0].numeric_columns())
    prediction = when(is_valid, col("prediction")).alias("prediction")
    return model.transform(df).select(*map(quoted, df.columns), prediction)


def with_class(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a multinomial model's ``predicted_class`` and that class's ``probability``."""
    probability = array_max(vector_to_array(col("probability"))).alias("probability")
    return model.transform(df).select(
        *map(quoted, df.columns), "predicted_class", probability
    )


def rmse_by_tree_count(df: DataFrame, model: PipelineModel) -> list[float | None]:
    """Return a boosted regressor's RMSE after each iteration; all ``None`` if ``df`` is empty.

    If ``df`` holds weighted examples, the RMSE is weighted to match the original rows.
    """
    featurizer, gbt_model = model.stages
    if df.isEmpty():
        return [None] * gbt_model.getNumTrees
    examples = df if WEIGHT in df.columns else df.withColumn(WEIGHT, lit(1))
    return [
        math.sqrt(mse)
        for mse in gbt_model.evaluateEachIteration(
            featurizer.transform(examples), "squared"
        )
    ]
