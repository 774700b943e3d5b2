"""Test metrics against brute-force references, and approximations against exact results."""

import random

import pytest
from tablewright.operators.profiling import approx_distinct_profile
from tablewright.operators.roc import approx_area_under_roc, area_under_roc, roc_points
from tablewright.plans.ads.analysis import approx_distinct_counts, site_reach
from tablewright.plans.ads.sql import DISTINCT_COUNTS
from tablewright.plans.churn.analysis import drop_rate_approx_auc
from tablewright.sources.tables import create_local_dataframe
from tests.awkward import INF, NAN
from tests.support import pairwise_auc, run_sql, settings


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_exact_auc_across_many_partitions(spark):
    rng = random.Random(3)
    edge_case_scores = [None, NAN, INF, -INF, 0.0, -0.0, 0.5]
    rows = [
        (
            rng.choice("ab"),
            (
                rng.choice(edge_case_scores)
                if rng.random() < 0.4
                else rng.gauss(label or 0, 1)
            ),
            label,
        )
        for label in rng.choices([0, 1, 2, None], [5, 3, 1, 1], k=3000)
    ]
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.enabled": "false"},
    ):
        results = area_under_roc(
            create_local_dataframe(spark, rows, "g string, s double, y int"),
            "s",
            "y",
            by=["g"],
        ).collect()
    assert len(results) == 2
    for result in results:
        valid_pairs = [
            (s, y)
            for g, s, y in rows
            if g == result.g and s is not None and s == s and y in (0, 1)
        ]
        assert result.n_positive + result.n_negative == len(valid_pairs)
        assert result.auc == pytest.approx(pairwise_auc(valid_pairs), rel=1e-12)


def test_auc_applies_frequency_weights_without_overflow(spark):
    df = create_local_dataframe(
        spark,
        [(0.1, 0, 3 * 10**12), (0.7, 0, 10**12), (0.5, 1, 10**12)],
        "s double, y int, n bigint",
    )
    assert area_under_roc(df, "s", "y", weight="n").first().auc == 0.75


def test_auc_is_null_for_single_class(spark):
    df = create_local_dataframe(spark, [(0.1, 1), (0.2, 1)], "s double, y int")
    assert tuple(area_under_roc(df, "s", "y").first()) == (2, 0, None)
    assert tuple(approx_area_under_roc(df, "s", "y").first()) == (2, 0, None)


@pytest.mark.parametrize(
    "score",
    [
        pytest.param("randn(1) + y", id="normal"),
        pytest.param("exp(30 * (randn(1) + y))", id="heavy_tail"),
        pytest.param("1e9 + (rand(1) + y / 3) / 1e3", id="narrow"),
        pytest.param("if(id % 3 = 0, 0, round(randn(1) + y))", id="mostly_ties"),
    ],
)
def test_approx_auc_is_within_error_bound(spark, score):
    df = spark.range(0, 200_000, numPartitions=70).selectExpr(
        "id", "int(id % 50 = 1) AS y"
    )
    df = df.selectExpr(f"{score} AS s", "y")
    exact = area_under_roc(df, "s", "y").first()
    estimate = approx_area_under_roc(df, "s", "y").first()
    assert estimate[:2] == exact[:2]
    assert estimate.approx_auc == pytest.approx(exact.auc, abs=0.005)


def test_roc_points_match_brute_force_at_each_threshold(spark):
    rng = random.Random(5)
    scores = [None, NAN, 0.0, 0.25, 1.0, *(rng.random() / 1000 for _ in range(200))]
    rows = [(rng.choice(scores), rng.choice([0, 0, 1, 2, None])) for _ in range(500)]
    valid_pairs = [(s, y) for s, y in rows if s is not None and s == s and y in (0, 1)]
    labels = [y for _, y in valid_pairs]
    expected = []
    for threshold in sorted({s for s, _ in valid_pairs}, reverse=True):
        flagged_labels = [y for s, y in valid_pairs if s >= threshold]
        rates = [flagged_labels.count(y) / labels.count(y) for y in (1, 0)]
        expected.append(
            (
                threshold,
                len(flagged_labels),
                sum(flagged_labels) / len(flagged_labels),
                *rates,
            )
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            roc_points(
                create_local_dataframe(spark, rows, "s double, y int"), "s", "y"
            ).collect()
            == expected
        )


def test_drop_rate_approx_auc(spark, folder):
    sql = "SELECT call_drop_rate AS s, churn FROM subscribers WHERE churn IN (0, 1) AND NOT isnan(s)"
    pairs = run_sql(sql, folder)
    (result,) = drop_rate_approx_auc(spark, folder).collect()
    assert (result.n_positive, result.n_positive + result.n_negative) == (
        sum(y for _, y in pairs),
        len(pairs),
    )
    assert result.approx_auc == (
        pytest.approx(pairwise_auc(pairs), abs=0.005) if pairs else None
    )


def test_approx_distinct_counts(spark, folder):
    exact = {
        name: (data_type, n_distinct)
        for name, data_type, n_distinct in run_sql(DISTINCT_COUNTS, folder)
    }
    estimates = approx_distinct_counts(spark, folder).collect()
    assert sorted(row.column_name for row in estimates) == sorted(exact)
    for name, data_type, n_values, estimate in estimates:
        assert (data_type, estimate) == (
            exact[name][0],
            pytest.approx(exact[name][1], rel=0.05),
        )
        if name != "hr":
            assert [(n_values,)] == run_sql(
                f"SELECT count({name}) FROM ad_impressions", folder
            )


def test_approx_distinct_with_high_cardinality_across_many_partitions(spark):
    df = spark.range(0, 2_000_000, numPartitions=100).selectExpr(
        "id", "string(id % 300000) AS text"
    )
    estimates = dict(
        approx_distinct_profile(df, df.columns)
        .select("column_name", "approx_distinct")
        .collect()
    )
    assert estimates == pytest.approx({"id": 2_000_000, "text": 300_000}, rel=0.03)


def test_site_reach(spark, folder):
    sql = """SELECT site_id, count(*), count(*) FILTER (click = 1), count(DISTINCT device_id)
             FROM ad_impressions GROUP BY site_id"""
    exact = {site: metrics for site, *metrics in run_sql(sql, folder)}
    reach = site_reach(spark, folder).collect()
    assert len(reach) == len(exact)
    for site, n_rows, n_clicks, estimate in reach:
        assert [n_rows, n_clicks] == exact[site][:2]
        assert estimate == pytest.approx(exact[site][2], rel=0.05)
