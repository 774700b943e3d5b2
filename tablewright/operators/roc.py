"""Area under the ROC curve (AUC): the fraction of positive-negative pairs ranked correctly, counting ties as half."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from tablewright.functions.literals import array_literal
from tablewright.functions.numbers import safe_divide
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.profiling import MERGE_GROUPS
from tablewright.workspace import cut_lineage


def is_labelled(label: str) -> Column:
    """Check that a binary label is 0 or 1, rather than null or another value."""
    return col(label).isin(0, 1)


def class_counts(label: str, weight: str | None = None) -> list[Column]:
    """Return the aggregates ``n_positive`` and ``n_negative``: row counts, or ``weight`` sums, for labels 1 and 0."""
    row_weight = col(weight) if weight else lit(1)
    return [
        F.sum(when(col(label) == value, row_weight).otherwise(0)).alias(name)
        for name, value in (("n_positive", 1), ("n_negative", 0))
    ]


def area_under_roc(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group. AUC is null if a class is absent.

    Rows are ignored unless the label is 0 or 1 and the score is neither null nor NaN.
    """
    scored = df.filter(is_labelled(label)).dropna(subset=score)
    return auc_from_counts(
        scored.groupBy(*by, col(score).alias("score")).agg(
            *class_counts(label, weight)
        ),
        by,
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``auc`` per group from rows of ``score``, ``n_positive`` and ``n_negative``.

    All columns except ``by`` and ``score`` are summed into the result. Distinct scores are range-partitioned
    and aggregated in parallel; the final merge reads only one row per partition and group.
    """
    points = (
        _aggregate_by_score(counts, by)
        .repartitionByRange(*by, "score")
        .withColumn("_range", spark_partition_id())
    )
    partial_aggs = _merge_partial_aggregates(points, [*by, "_range"], order="score")
    return _with_auc(_merge_partial_aggregates(partial_aggs, by, order="_range"))


def auc_and_accuracy_from_counts(counts: DataFrame) -> DataFrame:
    """Return one row with :func:`auc_from_counts` for probabilities and the ``accuracy`` of predicting 1 above 0.5."""
    n_correct = "if(score > 0.5, n_positive, n_negative) AS n_correct"
    totals = auc_from_counts(
        counts.selectExpr("score", "n_positive", "n_negative", n_correct)
    )
    accuracy = safe_divide("n_correct", expr("n_positive + n_negative")).alias(
        "accuracy"
    )
    return totals.select("n_positive", "n_negative", "auc", accuracy)


def approx_area_under_roc(
    df: DataFrame, score: str, label: str, max_error: float = 0.005
) -> DataFrame:
    """Return one row with exact ``n_positive`` and ``n_negative`` and an ``approx_auc`` within ``max_error``.

    Each class's scores are summarized by evenly spaced quantiles, so only sketches are shuffled. With q quantiles
    of rank error e, the error is at most 1/2q + e for each distribution, and twice that for the AUC.
    """
    n_quantiles = math.ceil(2 / max_error)
    ranks = array_literal(
        [(i + 0.5) / n_quantiles for i in range(n_quantiles)], "double"
    )
    quantiles = percentile_approx(col(score).cast("double"), ranks, 10 * n_quantiles)
    sketches = (
        df.filter(is_labelled(label))
        .dropna(subset=score)
        .groupBy(label, spark_partition_id() % MERGE_GROUPS)
        .agg(quantiles.alias("quantiles"), *class_counts(label))
    )
    # Each quantile is weighted by its sketch's full count. The common factor cancels out in the AUC.
    points = sketches.select(
        explode("quantiles").alias("score"), "n_positive", "n_negative"
    )
    return _with_auc(
        _merge_partial_aggregates(_aggregate_by_score(points, ()), (), order="score")
    ).selectExpr(
        f"n_positive div {n_quantiles} AS n_positive",
        f"n_negative div {n_quantiles} AS n_negative",
        "auc AS approx_auc",
    )


def roc_points(df: DataFrame, score: str, label: str) -> DataFrame:
    """Compute classification metrics using each distinct score as an inclusive ``cutoff``, in descending order.

    Each row has ``n_flagged``, ``precision_score``, ``recall_score`` and ``false_positive_rate``. Input rows are
    filtered as in :func:`area_under_roc`.
    """
    # Aggregate before filtering on the score: predicate pushdown would otherwise evaluate the model twice.
    counts = (
        df.filter(is_labelled(label))
        .groupBy(col(score).alias("cutoff"))
        .agg(*class_counts(label))
    )
    thresholds = cut_lineage(counts).dropna(subset="cutoff")
    true_positives = col("n_positive_so_far")
    false_positives = col("n_negative_so_far")
    points = with_running_totals(
        thresholds, [desc("cutoff")], ["n_positive", "n_negative"]
    ).select(
        "cutoff",
        (true_positives + false_positives).alias("n_flagged"),
        safe_divide(true_positives, true_positives + false_positives).alias(
            "precision_score"
        ),
        safe_divide(true_positives, "n_positive_total").alias("recall_score"),
        safe_divide(false_positives, "n_negative_total").alias("false_positive_rate"),
    )
    return points.orderBy(desc("cutoff"))


def _sum_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in df.columns
        if name not in by
    ]
    return df.groupBy(*by).agg(*totals)


def _aggregate_by_score(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group and score. Each tied positive-negative pair adds 0.5 to ``_wins``."""
    return _sum_by_group(counts, [*by, "score"]).withColumn(
        "_wins", expr("double(n_positive) * n_negative / 2")
    )


def _merge_partial_aggregates(
    df: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Merge partial aggregates per group, adding pairs of each row's positives and preceding negatives to ``_wins``."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding_window), lit(0)).cast(
        "double"
    )
    return _sum_by_group(
        df.withColumn("_wins", col("_wins") + col("n_positive") * negatives_below).drop(
            order
        ),
        by,
    )


def _with_auc(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "auc", safe_divide("_wins", expr("double(n_positive) * n_negative"))
    ).drop("_wins")
