"""Exploratory analysis of the impression log: click-through rates (CTR), cardinalities and predictive power."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
)
from pyspark.sql.types import IntegerType, StringType

from tablewright.functions.hashing import fingerprint
from tablewright.functions.names import columns_of_type
from tablewright.functions.numbers import safe_divide, divide_or_zero
from tablewright.operators.categories import categorical_counts
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import get_first_rows
from tablewright.operators.profiling import (
    SKETCH_BITS,
    approx_distinct_profile,
    distinct_profile,
    fill_missing_profile_rows,
    value_counts,
)
from tablewright.operators.rates import rate_by
from tablewright.operators.roc import (
    auc_and_accuracy_from_counts,
    auc_from_counts,
    class_counts,
    is_labelled,
)
from tablewright.plans.ads.impressions import (
    LABEL,
    MAX_CATEGORIES,
    deliveries_path,
    read_deliveries,
    read_log,
    read_stored_log,
    with_hour_of_day,
)
from tablewright.plans.ads.ingest import convert_deliveries
from tablewright.plans.results import JobResult
from tablewright.workspace import cut_lineage, scratch_path


def explore_log(spark: SparkSession, log: str) -> JobResult:
    """Report the click-through rates, distinct counts and candidate features of the Parquet log at ``log``.

    The ``banner_pos`` and ``hr`` reports give the impression count and CTR per value, sorted by value. The
    ``distinct`` report gives each column's cardinality and whether it qualifies as a feature, by ascending count.
    """
    impressions = with_hour_of_day(read_log(spark, log))

    def format_report(rates: DataFrame, name: str, section: int) -> DataFrame:
        sort_keys = (f"{section} AS part", f"{name} AS place")
        return rates.selectExpr(
            *sort_keys,
            f"'{name}' AS report",
            f"string({name}) AS item",
            "n_rows AS n",
            "ctr",
        )

    by_banner = format_report(_compute_ctr_by_banner(impressions), "banner_pos", 1)
    by_hour = format_report(_compute_ctr_by_hour(impressions), "hr", 2)
    counts = _distinct_counts(impressions).selectExpr(
        "3 AS part",
        "n_distinct AS place",
        "'distinct' AS report",
        "column_name AS item",
        "n_distinct AS n",
        f"n_distinct <= {MAX_CATEGORIES} AND column_name != '{LABEL}' AS is_feature",
    )
    reports = by_banner.union(by_hour).unionByName(counts, allowMissingColumns=True)
    return JobResult(reports.orderBy("part", "place", "item").drop("part", "place"))


def run_explore_job(spark: SparkSession, deliveries: str, parquet: str) -> JobResult:
    """Convert impression files to Parquet, then report CTRs, distinct counts and candidate features from the output."""
    convert_deliveries(spark, deliveries, parquet)
    return explore_log(spark, parquet)


def _compute_ctr_by_banner(impressions: DataFrame) -> DataFrame:
    return rate_by(impressions, ["banner_pos"], LABEL, "ctr", per="banner_pos")


def _compute_ctr_by_hour(impressions: DataFrame) -> DataFrame:
    return rate_by(impressions, ["hr"], LABEL, "ctr", per="hour")


def _distinct_counts(impressions: DataFrame) -> DataFrame:
    return distinct_profile(
        impressions, columns_of_type(impressions, StringType, IntegerType)
    ).drop("n_missing")


def explore_job_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`run_explore_job` on the delivered records and return its reports."""
    return run_explore_job(
        spark, deliveries_path(tables), scratch_path(spark, "impressions")
    ).rows


def preview(spark: SparkSession, tables: str, n_rows: int = 20) -> DataFrame:
    """Return the earliest impressions in a deterministic order, with their hour of day."""
    order = ["hour", "id", "click", "banner_pos", "site_id"]
    head = get_first_rows(
        read_stored_log(spark, tables).select(*order),
        [asc_nulls_last(name) for name in order],
        n_rows,
    )
    return with_hour_of_day(head).select(
        "row_no", "id", "hour", "hr", "click", "banner_pos", "site_id"
    )


def ctr_by_banner(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the CTR per banner position. Impressions with a null position are counted but get a null CTR."""
    return _compute_ctr_by_banner(read_stored_log(spark, tables)).orderBy("banner_pos")


def ctr_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the CTR per hour of day, over the impressions with a non-null time code."""
    return _compute_ctr_by_hour(
        with_hour_of_day(read_stored_log(spark, tables))
    ).orderBy("hr")


def ctr_by_feature(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the CTR for each value of each categorical feature."""
    impressions = with_hour_of_day(read_stored_log(spark, tables))
    counts = categorical_counts(
        impressions, MAX_CATEGORIES, exclude=[LABEL], sums=[LABEL]
    )
    return counts.drop("code").withColumn("ctr", safe_divide("click_sum", "n_rows"))


def impressions_with_site_ctr(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich impressions with their site's impression count and CTR, dropping those with a null site."""
    impressions = (
        read_stored_log(spark, tables)
        .select("id", "site_id", LABEL)
        .filter("site_id IS NOT NULL")
    )
    sites = rate_by(impressions, ["site_id"], LABEL, "site_ctr").withColumnRenamed(
        "n_rows", "site_rows"
    )
    return lookup_join(impressions, sites.drop("click_sum"), "site_id").select(
        *impressions.columns, "site_rows", "site_ctr"
    )


def site_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Return each site's exact impression and click counts and its approximate distinct device count."""
    by_site = (
        read_stored_log(spark, tables)
        .withColumn("device", fingerprint("device_id"))
        .groupBy("site_id")
    )
    return by_site.agg(
        count("*").alias("n_rows"),
        count_if(col(LABEL) == 1).alias("n_clicks"),
        hll_sketch_estimate(hll_sketch_agg("device", SKETCH_BITS)).alias(
            "approx_devices"
        ),
    )


def distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact distinct count of each string and int column."""
    return _distinct_counts(with_hour_of_day(read_stored_log(spark, tables)))


def approx_distinct_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate :func:`distinct_counts` without shuffling the column values."""
    impressions = with_hour_of_day(read_stored_log(spark, tables))
    return approx_distinct_profile(
        impressions, columns_of_type(impressions, StringType, IntegerType)
    )


def feature_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each column's univariate AUC, using the CTR of each value as the score.

    The AUC is measured in-sample, so it is biased upward for high-cardinality columns.
    """
    impressions = read_stored_log(spark, tables).filter(is_labelled(LABEL))
    feature_columns = [
        name for name in impressions.columns if name not in ("id", LABEL)
    ]
    counts = value_counts(
        impressions, feature_columns, *class_counts(LABEL)
    ).selectExpr(
        "column_name",
        "n_positive",
        "n_negative",
        "n_positive / n_rows AS score",
        "1 AS n_groups",
    )
    auc_by_column = auc_from_counts(counts, ["column_name"]).select(
        "column_name", "n_groups", "auc"
    )
    return fill_missing_profile_rows(auc_by_column, feature_columns, zero=["n_groups"])


def site_baseline_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute AUC and accuracy on new deliveries for a baseline that predicts each site's historical CTR.

    Unseen sites fall back to the overall CTR. A trained model should outperform this baseline.
    """

    def count_by_site(impressions: DataFrame) -> DataFrame:
        return (
            impressions.filter(is_labelled(LABEL))
            .groupBy("site_id")
            .agg(*class_counts(LABEL))
        )

    history = cut_lineage(count_by_site(read_stored_log(spark, tables)))
    overall_ctr = history.agg(
        divide_or_zero(F.sum("n_positive"), expr("sum(n_positive + n_negative)"))
    ).first()[0]
    site_ctr = history.selectExpr(
        "site_id", "n_positive / (n_positive + n_negative) AS score"
    )
    # Aggregate both sides to one row per site before the join to avoid skew from high-volume sites.
    scored = count_by_site(read_deliveries(spark, deliveries_path(tables))).join(
        site_ctr, "site_id", "left"
    )
    return auc_and_accuracy_from_counts(scored.fillna(overall_ctr, "score"))
