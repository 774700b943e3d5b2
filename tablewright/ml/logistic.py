"""Multinomial logistic regression with string class labels."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp

from tablewright.functions.literals import index_in_list
from tablewright.functions.names import column
from tablewright.ml.examples import WEIGHT, build_training_examples
from tablewright.ml.features import FeatureEncoder, as_label
from tablewright.operators.categories import CodeOrder, all_categories, category_counts
from tablewright.session import run_concurrently
from tablewright.sources.tables import create_local_dataframe

# High enough that the solver converges before reaching the limit.
MAX_ITERATIONS = 1000

_COEFFICIENT_SCHEMA = "class string, term string, coefficient double"


def fit_multinomial(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float = 0.0,
    l1_share: float = 0.0,
) -> PipelineModel:
    """Fit intercepts and coefficients for every class of ``label``; the model adds ``predicted_class``.

    Minimises the summed log loss plus ``penalty`` times half the sum of the squared coefficients, on unscaled
    features. ``l1_share`` is the elastic net mixing parameter: the fraction of the penalty applied as L1.
    """
    examples, classes = _build_indexed_examples(df, features, label)
    # Spark's regParam is relative to the mean loss, not the summed loss.
    strength = penalty / examples.agg(F.sum(WEIGHT)).first()[0] if penalty else 0.0
    return _fit(examples, features, classes, strength, l1_share)


def regularisation_path(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    strengths: Sequence[float],
    l1_share: float,
) -> DataFrame:
    """Return the :func:`coefficient_table` for each regularisation ``strength``; empty if ``df`` is empty.

    The penalty applies to standardised coefficients w, each a coefficient times its feature's sample standard
    deviation. Each fit minimises the mean log loss plus ``strength`` times the sum of
    ``l1_share * |w| + (1 - l1_share) * w * w / 2``. Coefficients are reported on the original feature scale.
    """
    spark, schema, strengths = (
        df.sparkSession,
        f"strength double, {_COEFFICIENT_SCHEMA}",
        sorted(set(strengths)),
    )
    n_rows, *stddevs = df.agg(
        count("*"), *(stddev_samp(column(name)) for name in features)
    ).first()
    if not n_rows:
        return create_local_dataframe(spark, [], schema)
    # Scale manually: Spark's built-in standardisation does not treat example weights as frequency weights.
    scales = {name: stddev or 1.0 for name, stddev in zip(features, stddevs)}
    scaled_df = df.withColumns(
        {name: column(name) / scale for name, scale in scales.items()}
    )
    examples, classes = _build_indexed_examples(
        scaled_df, features, label, len(strengths)
    )
    models = run_concurrently(
        spark,
        [
            partial(_fit, examples, features, classes, strength, l1_share)
            for strength in strengths
        ],
    )
    path_rows = [
        (float(strength), class_name, term, value / scales.get(term, 1.0))
        for strength, model in zip(strengths, models)
        for class_name, term, value in _extract_coefficients(model)
    ]
    return create_local_dataframe(spark, path_rows, schema)


def coefficient_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the ``coefficient`` of each ``class`` and ``term``; a term is ``"intercept"`` or a feature name."""
    return create_local_dataframe(
        spark, _extract_coefficients(model), _COEFFICIENT_SCHEMA
    )


def _build_indexed_examples(
    df: DataFrame, features: Sequence[str], label: str, parallelism: int = 1
) -> tuple[DataFrame, list[str]]:
    examples = build_training_examples(df, [*features, label], parallelism)
    classes = all_categories(
        category_counts(examples, [label]), [label], CodeOrder.ALPHABET
    )[label]
    return (
        examples.select(
            "*",
            as_label(index_in_list(examples, label, classes), classes, "class_code"),
        ),
        classes,
    )


def _fit(
    examples: DataFrame,
    features: Sequence[str],
    classes: list[str],
    strength: float,
    l1_share: float,
) -> PipelineModel:
    estimator = LogisticRegression(
        family="multinomial",
        labelCol="class_code",
        weightCol=WEIGHT,
        regParam=strength,
        elasticNetParam=l1_share,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    return Pipeline(stages=[FeatureEncoder(features), estimator, label_decoder]).fit(
        examples
    )


def _extract_coefficients(model: PipelineModel) -> list[tuple[str, str, float]]:
    encoder, regression, label_decoder = model.stages
    classes = label_decoder.getLabels()
    terms = ["intercept", *encoder.numeric_columns()]
    # A single class has probability 1 for any intercept; use 0 instead of the infinity that Spark reports.
    intercepts = regression.interceptVector.toArray() if len(classes) > 1 else [0.0]
    return [
        (class_name, term, float(value))
        for class_name, intercept, weights in zip(
            classes, intercepts, regression.coefficientMatrix.toArray()
        )
        for term, value in zip(terms, [intercept, *weights])
    ]
