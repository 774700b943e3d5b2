"""Score strings by the calibrated likelihood ratio of two character-level Markov models, accepted and rejected.

Each model interpolates all orders up to a limit with Witten-Bell smoothing, which gives more weight to contexts that
are frequent and followed by few distinct characters. Counts stay in DataFrames, so they need not fit on one machine.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asinh,
    avg,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tablewright.operators.joins import lookup_join
from tablewright.workspace import cut_lineage

CLASSES = ("accepted", "rejected")

# Below order zero, back off to a uniform probability, sized for the printable ASCII characters plus the end marker.
ALPHABET_SIZE = 96

_START, _END = "\x02", "\x03"
_NEWTON_STEPS = 100


def likelihood_ratios(strings: DataFrame, training: DataFrame, order: int) -> DataFrame:
    """Return ``spelling`` and ``log_ratio`` for ``strings``, whose ``spelling`` values must be distinct and non-null.

    ``training`` holds the ``accepted`` and ``rejected`` counts of each ``spelling``. The ratio is the accepted model's
    log-likelihood minus the rejected model's, averaged over the predicted symbols: the characters and the end marker.
    """
    counts = (
        _explode_ngrams(training, order)
        .groupBy("gram")
        .agg(*(F.sum(label).alias(label) for label in CLASSES))
    )
    counts = (
        _explode_suffixes(counts, order)
        .groupBy("suffix", "context")
        .agg(*(F.sum(label).alias(label) for label in CLASSES))
    )
    counts = cut_lineage(counts)
    context_counts = counts.groupBy("context").agg(
        *(F.sum(label).alias(f"{label}_total") for label in CLASSES),
        *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in CLASSES),
    )

    # Key the n-grams by a digest so that each row does not carry its full, arbitrarily long source string.
    keyed_strings = strings.select(
        "spelling", unhex(sha2("spelling", 256)).alias("digest")
    )
    ngrams = _explode_ngrams(keyed_strings, order).drop("spelling")
    suffix_counts = lookup_join(
        _explode_suffixes(ngrams.select("gram").distinct(), order),
        counts.drop("context"),
        "suffix",
        "left",
    )
    suffix_counts = lookup_join(
        suffix_counts, context_counts, "context", "left"
    ).fillna(0)
    count_columns = [
        label + column_suffix
        for label in CLASSES
        for column_suffix in ("", "_total", "_kinds")
    ]
    backoff_chains = suffix_counts.groupBy("gram").agg(
        sort_array(collect_list(struct("length", *count_columns))).alias("ladder")
    )
    accepted_prob, rejected_prob = (
        _interpolated_probability(col("ladder"), label) for label in CLASSES
    )
    # Decimal sums are exact, so the result does not depend on the order in which tasks aggregate the terms.
    ratios = backoff_chains.select(
        "gram",
        log(accepted_prob / rejected_prob).cast("decimal(18,12)").alias("log_ratio"),
    )
    mean_ratios = (
        lookup_join(ngrams, ratios, "gram")
        .groupBy("digest")
        .agg(avg("log_ratio").cast("double").alias("log_ratio"))
    )
    return keyed_strings.join(mean_ratios, "digest").drop("digest")


def calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept that map ``log_ratio`` to the log odds of acceptance (Platt scaling; Platt, 1999).

    ``held_out`` holds the ``accepted`` and ``rejected`` counts of strings outside the training data. Only a histogram
    of at most a few thousand bins is collected to the driver. If the fitted slope is not positive, returns (1, 0),
    which leaves the ratio unchanged.
    """
    histogram = (
        held_out.groupBy(F.round(asinh("log_ratio"), 3))
        .agg(*map(F.sum, CLASSES))
        .collect()
    )
    slope, intercept = _fit_sigmoid(
        sorted(
            (math.sinh(bin_value), accepted, rejected)
            for bin_value, accepted, rejected in histogram
        )
    )
    return (slope, intercept) if slope > 0 else (1.0, 0.0)


def _explode_ngrams(strings: DataFrame, order: int) -> DataFrame:
    """Return one row per predicted symbol in each string; ``gram`` is its ``order`` predecessors plus the symbol."""
    padded = concat(lit(_START * order), "spelling", lit(_END))
    return strings.withColumn(
        "gram", explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))
    )


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn("length", explode(lit(list(range(1, order + 2)))))
    suffix = right("gram", "length")
    return exploded.withColumns(
        {"suffix": suffix, "context": left(suffix, col("length") - 1)}
    )


def _interpolated_probability(backoff_chain: Column, label: str) -> Column:
    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{label}_total"]
        n_distinct = counts[f"{label}_kinds"]
        return when(
            total > 0,
            (counts[label] + n_distinct * lower_order_prob) / (total + n_distinct),
        ).otherwise(lower_order_prob)

    return aggregate(backoff_chain, lit(1 / ALPHABET_SIZE), interpolate)


def _fit_sigmoid(histogram: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    n_accepted = sum(row[1] for row in histogram)
    n_rejected = sum(row[2] for row in histogram)
    slope = intercept = 0.0
    if not (n_accepted and n_rejected):
        return slope, intercept
    # Smooth the targets away from 0 and 1 to keep the fit finite when the classes are perfectly separable.
    positive_target = (n_accepted + 1) / (n_accepted + 2)
    negative_target = 1 / (n_rejected + 2)
    for _ in range(_NEWTON_STEPS):
        gradient, hessian = [0.0, 0.0], [1e-9, 0.0, 1e-9]
        for ratio, accepted, rejected in histogram:
            prob = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            error, weight = accepted * (positive_target - prob) + rejected * (
                negative_target - prob
            ), (accepted + rejected) * prob * (1 - prob)
            gradient = [
                total + error * ratio**power for power, total in enumerate(gradient)
            ]
            hessian = [
                total + weight * ratio**power for power, total in enumerate(hessian)
            ]
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        if determinant <= 0 or max(map(abs, gradient)) < 1e-9 * (
            n_accepted + n_rejected
        ):
            break
        slope += (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept += (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant
    return slope, intercept
