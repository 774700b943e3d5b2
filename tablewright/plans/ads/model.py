"""Click models: gradient-boosted trees on low-cardinality features, and a wide regression that adds high-cardinality ones."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.examples import build_training_examples
from tablewright.ml.explain import feature_weights
from tablewright.ml.features import FeatureEncoder
from tablewright.ml.learners import BoostingConfig, fit_boosted_classifier
from tablewright.ml.scoring import hard_prediction, with_probability
from tablewright.ml.store import load_model, save_model
from tablewright.ml.wide import fit_wide_model, value_weights
from tablewright.operators.categories import Categories
from tablewright.operators.roc import (
    auc_and_accuracy_from_counts,
    class_counts,
    is_labelled,
)
from tablewright.operators.splitting import split_nearly_distinct
from tablewright.plans.ads.features import select_click_features
from tablewright.plans.ads.impressions import (
    IMPRESSION_SCHEMA,
    LABEL,
    MAX_CATEGORIES,
    deliveries_path,
    log_path,
    read_deliveries,
    read_log,
    with_hour_of_day,
)
from tablewright.plans.ads.ingest import convert_deliveries
from tablewright.plans.results import JobResult, collect_records, log_and_build_result
from tablewright.workspace import cut_lineage, scratch_path

# One bin per category, plus one for null and unseen values.
CLICK_GBT_PARAMS = BoostingConfig(
    n_trees=10, max_depth=10, max_bins=MAX_CATEGORIES + 1, seed=42
)

# Exclude device IDs and IPs, whose cardinality grows with the log, and the hourly timestamp, which never recurs.
WIDE_FEATURES = [
    *(
        name
        for name in IMPRESSION_SCHEMA.names
        if name not in ("id", LABEL, "hour", "device_id", "device_ip")
    ),
    "hr",
]
WIDE_REG_PARAM = 10.0


def fit_click_model(
    impressions: DataFrame,
    features: Categories,
    trees: BoostingConfig = CLICK_GBT_PARAMS,
) -> PipelineModel:
    """Fit a gradient-boosted classifier on impressions with a click label of 0 or 1."""
    labelled_df = impressions.filter(is_labelled(LABEL))
    examples = build_training_examples(labelled_df, [*features, LABEL])
    return fit_boosted_classifier(
        examples, FeatureEncoder(categories=features), LABEL, trees
    )


def score_impressions(impressions: DataFrame, model: PipelineModel) -> DataFrame:
    """Score batch or streaming impressions, returning ``id``, ``click`` and the click probability as ``score``."""
    return with_probability(with_hour_of_day(impressions), model).select(
        "id", LABEL, "score"
    )


def run_click_job(
    spark: SparkSession, deliveries: str, parquet: str, model: str
) -> JobResult:
    """Convert impression files to Parquet, train the click model on a 70% split, then save, reload and evaluate it.

    The result contains a score for every labelled record. The report includes test ROC AUC, test accuracy and
    feature importances in descending order.
    """
    impressions = with_hour_of_day(convert_deliveries(spark, deliveries, parquet).rows)
    features = select_click_features(impressions)
    labelled_df = impressions.filter(is_labelled(LABEL)).select("id", LABEL, *features)
    split_df = split_nearly_distinct(labelled_df)
    save_model(spark, fit_click_model(split_df.filter("NOT is_test"), features), model)

    loaded_model = load_model(spark, model)
    scored_df = cut_lineage(
        with_probability(split_df, loaded_model).select(
            "id", LABEL, "is_test", "score", hard_prediction()
        )
    )
    test_metrics = auc_and_accuracy_from_counts(
        scored_df.filter("is_test").groupBy("score").agg(*class_counts(LABEL))
    ).first()
    return log_and_build_result(
        scored_df,
        test_auc=test_metrics.auc,
        test_accuracy=test_metrics.accuracy,
        feature_weights=collect_records(
            feature_weights(spark, loaded_model).select("feature", "weight")
        ),
    )


def train_click_model(spark: SparkSession, log: str, model: str) -> JobResult:
    """Train the click model on the full stored log, save it and return its feature importances."""
    fitted_model = _fit_on_log(spark, log)
    save_model(spark, fitted_model, model)
    return JobResult(feature_weights(spark, fitted_model))


def train_wide_click_model(
    spark: SparkSession, log: str, model: str, penalty: float = WIDE_REG_PARAM
) -> JobResult:
    """Train and save the wide click model, returning the weight of each site, app, device model and ad code."""
    fitted_model = fit_wide_model(
        with_hour_of_day(read_log(spark, log)), WIDE_FEATURES, LABEL, penalty
    )
    save_model(spark, fitted_model, model)
    return JobResult(value_weights(spark, fitted_model))


def score_deliveries(spark: SparkSession, model: str, deliveries: str) -> JobResult:
    """Score every record in the delivered impression files with a saved GBT or wide click model."""
    scored_df = score_impressions(
        read_deliveries(spark, deliveries), load_model(spark, model)
    )
    return JobResult(scored_df.select("*", hard_prediction()))


def _fit_on_log(spark: SparkSession, log: str) -> PipelineModel:
    impressions = with_hour_of_day(read_log(spark, log))
    return fit_click_model(impressions, select_click_features(impressions))


def click_job_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Run :func:`run_click_job` and return the scored records."""
    parquet_path = scratch_path(spark, "impressions")
    model_path = scratch_path(spark, "click-model")
    return run_click_job(spark, deliveries_path(tables), parquet_path, model_path).rows


def click_feature_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Train a click model on the stored log and return its feature importances in descending order."""
    return feature_weights(spark, _fit_on_log(spark, log_path(tables))).drop("kind")


def delivery_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a GBT model on the stored log, save and reload it, then score new deliveries."""
    model_path = scratch_path(spark, "click-model")
    train_click_model(spark, log_path(tables), model_path)
    return score_deliveries(spark, model_path, deliveries_path(tables)).rows


def wide_delivery_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a wide model on the stored log, save and reload it, then score new deliveries."""
    model_path = scratch_path(spark, "wide-click-model")
    train_wide_click_model(spark, log_path(tables), model_path)
    return score_deliveries(spark, model_path, deliveries_path(tables)).rows.drop(
        "prediction"
    )
