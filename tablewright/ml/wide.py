"""Binary logistic regression with one weight per distinct feature value, regardless of cardinality or frequency.

Training rows store one small integer code per feature, so the per-row cost is independent of the number of weights,
and rows are never shuffled. The model uses only built-in Spark stages, scores without a shuffle and supports streaming.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if

from tablewright.functions.names import quoted
from tablewright.ml.blocks import BLOCK_STORAGE_LEVEL, to_block_rdd, batches_to_tables
from tablewright.ml.indicators import minimise_log_loss
from tablewright.ml.store import assemble_stage
from tablewright.operators.roc import is_labelled
from tablewright.sources.tables import create_local_dataframe


def fit_wide_model(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> PipelineModel:
    """Fit on the rows labelled 0 or 1, minimising the summed log loss plus ``penalty / 2 * ||w||^2``.

    Null is treated as its own category, the intercept is not penalised, and unseen values contribute nothing to the
    score. If either class is missing from ``df``, the model's probability is null.
    """
    if not all(name.isidentifier() for name in features):
        raise ValueError("The names of the features must be plain identifiers.")
    class_counts = df.agg(*(count_if(col(label) == value) for value in (0, 1))).first()
    if not all(class_counts):
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
                )
            ]
        )
    labelled_df = df.filter(is_labelled(label))
    feature_exprs = [
        f"make_valid_utf8(string({quoted(name)})) AS x{i}"
        for i, name in enumerate(features)
    ]
    values = _distinct_values(labelled_df.selectExpr(*feature_exprs))
    blocks = to_block_rdd(
        labelled_df.selectExpr(*feature_exprs, f"{quoted(label)} = 1 AS label"),
        partial(_encode_block, values),
    )
    try:
        weights = minimise_log_loss(
            blocks.persist(BLOCK_STORAGE_LEVEL),
            [*map(len, values)],
            class_counts,
            penalty,
        )
    finally:
        blocks.unpersist()
    return _build_pipeline_model(df.sparkSession, features, label, values, weights)


def value_weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the ``weight`` of each ``column_name`` and ``value`` in a wide model; both are null for the intercept."""
    rows = []
    if len(model.stages) > 1:
        _, vectorizer, regression = model.stages
        rows.append((None, None, regression.intercept))
        for term, weight in zip(
            vectorizer.vocabulary,
            regression.coefficients.toArray().tolist(),
            strict=True,
        ):
            name, has_value, value = term.partition("=")
            rows.append((name, value if has_value else None, weight))
    return create_local_dataframe(
        spark, rows, "column_name string, value string, weight double"
    )


def _distinct_values(df: DataFrame) -> list[pa.Array]:
    """Return the sorted distinct values of each string column, including null."""
    n_columns = len(df.columns)

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: dict[int, list[pa.Array]] = {}
        for table in batches_to_tables(batches):
            for index, column_values in enumerate(table.columns):
                seen[index] = [
                    pa.chunked_array(
                        seen.get(index, []) + column_values.chunks
                    ).unique()
                ]
        for index, (column_values,) in seen.items():
            yield pa.record_batch(
                {
                    "place": np.full(len(column_values), index, np.int32),
                    "value": column_values,
                }
            )

    distinct = (
        df.mapInArrow(deduplicate_partition, "place int, value string")
        .distinct()
        .toArrow()
        .sort_by("value")
    )
    return [
        distinct["value"].filter(pc.equal(distinct["place"], index)).combine_chunks()
        for index in range(n_columns)
    ]


def _encode_block(
    values: Sequence[pa.Array], table: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    codes = [
        pc.index_in(column_values, categories).to_numpy()
        for column_values, categories in zip(table.columns, values)
    ]
    return (
        np.array(codes, np.min_scalar_type(max(map(len, values)))),
        table["label"].to_numpy(),
    )


def _build_pipeline_model(
    spark: SparkSession,
    features: Sequence[str],
    label: str,
    values: Sequence[pa.Array],
    weights: np.ndarray,
) -> PipelineModel:
    terms_sql = ", ".join(
        f"concat_ws('=', '{name}', string({quoted(name)}))" for name in features
    )
    vocabulary = [
        name if value is None else f"{name}={value}"
        for name, categories in zip(features, values)
        for value in categories.to_pylist()
    ]
    vocabulary_df = create_local_dataframe(
        spark, [(vocabulary,)], "vocabulary array<string>"
    )
    regression_row = Row(
        numClasses=2,
        numFeatures=len(vocabulary),
        interceptVector=DenseVector(weights[-1:]),
        coefficientMatrix=DenseMatrix(
            1, len(vocabulary), weights[:-1], isTransposed=True
        ),
        isMultinomial=False,
    )
    int_casts = {name: col(name).cast("int") for name in ("numClasses", "numFeatures")}
    coefficients_df = (
        spark.createDataFrame([regression_row]).withColumns(int_casts).coalesce(1)
    )
    vectorizer_params = {"inputCol": "terms", "outputCol": "features"}
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, array({terms_sql}) AS terms FROM __THIS__"
            ),
            assemble_stage(
                spark, CountVectorizerModel, vectorizer_params, {"data": vocabulary_df}
            ),
            assemble_stage(
                spark,
                LogisticRegressionModel,
                {"labelCol": label},
                {"data": coefficients_df},
            ),
        ]
    )
