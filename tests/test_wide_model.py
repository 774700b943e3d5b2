"""Test that the wide regression model converges in few iterations, even with collinear features."""

from pyspark.sql.functions import expr

from tablewright.ml.scoring import with_probability
from tablewright.ml.wide import fit_wide_model, value_weights
from tablewright.operators.profiling import value_counts
from tests.support import count_jobs

PENALTY = 10.0


def test_converges_quickly_with_hierarchical_features(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "int(pow(400, pmod(hash(id), 9973) / 9973)) AS site",
        "if(id % 200 = 0, NULL, site % 90) AS domain",
        "site % 90 % 7 AS category",
        "int(pow(100, pmod(hash(id, 1), 9973) / 9973)) AS ad",
        "ad % 12 AS campaign",
        "int(pmod(hash(id, 2), 100) < 5 + 3 * category + site % 5 + campaign) AS click",
    )
    features, models = df.columns[:-1], []
    assert (
        count_jobs(
            spark, lambda: models.append(fit_wide_model(df, features, "click", PENALTY))
        )
        < 90
    )

    # At the optimum, the residuals for each feature value sum to the gradient of the L2 penalty on its weight.
    weights = {
        (row.column_name, row.value): row.weight
        for row in value_weights(spark, models[0]).collect()
    }
    residuals = value_counts(
        with_probability(df, models[0]), features, expr("sum(click - score) AS error")
    ).collect()
    assert len(residuals) == len(weights) - 1
    assert all(
        abs(row.error - PENALTY * weights[row.column_name, row.value])
        < 1e-4 * row.n_rows
        for row in residuals
    )
