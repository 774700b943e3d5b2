"""Feature engineering for impressions: feature selection, categorical encoding and the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.ml.features import FeatureEncoder, with_indexed_label
from tablewright.operators.categories import (
    Categories,
    categorical_counts,
    code_table,
    select_categoricals,
    unseen_categories,
)
from tablewright.operators.splitting import random_split
from tablewright.plans.ads.impressions import (
    LABEL,
    MAX_CATEGORIES,
    deliveries_path,
    read_deliveries,
    read_stored_log,
    with_hour_of_day,
)
from tablewright.sources.tables import create_local_dataframe


def select_click_features(impressions: DataFrame) -> Categories:
    """Return the click model's features and their categories in vector order. ``impressions`` must have ``hr``."""
    return select_categoricals(impressions, MAX_CATEGORIES, exclude=[LABEL])


def categorical_features(spark: SparkSession, tables: str) -> DataFrame:
    """List the low-cardinality columns used as categorical features, with their feature vector indices."""
    impressions = with_hour_of_day(read_stored_log(spark, tables))
    dtypes = dict(impressions.dtypes)
    rows = [
        (name, dtypes[name], len(values), i)
        for i, (name, values) in enumerate(select_click_features(impressions).items())
    ]
    return create_local_dataframe(
        spark,
        rows,
        "column_name string, data_type string, n_distinct bigint, feature_no int",
    )


def category_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and code of each categorical feature value, coded by descending frequency."""
    return categorical_counts(
        with_hour_of_day(read_stored_log(spark, tables)),
        MAX_CATEGORIES,
        exclude=[LABEL],
    )


def device_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and code of each device IP, coded by descending frequency. Cardinality grows with the log."""
    return code_table(read_stored_log(spark, tables), "device_ip").withColumnRenamed(
        "category", "device_ip"
    )


def featurized_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each impression as a vector of category codes and a label, which is 0 for the most frequent click value.

    The ``features`` metadata holds the feature names, and the ``label`` metadata lists the click value of each code.
    """
    impressions = with_hour_of_day(read_stored_log(spark, tables))
    features = FeatureEncoder(categories=select_click_features(impressions)).as_array(
        impressions
    )
    return with_indexed_label(impressions, LABEL).select("id", features, "label")


def unseen_delivery_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Return the categories in new deliveries that are absent from the stored log, and so unseen by the model."""
    known_categories = select_click_features(
        with_hour_of_day(read_stored_log(spark, tables))
    )
    new_impressions = with_hour_of_day(read_deliveries(spark, deliveries_path(tables)))
    return unseen_categories(new_impressions, known_categories).withColumnRenamed(
        "n_rows", "n_records"
    )


def split_impressions(spark: SparkSession, tables: str) -> DataFrame:
    """Split the log 70/30 into training and test sets, keeping duplicate rows in the same set."""
    return random_split(read_stored_log(spark, tables)).select(
        "id", "hour", "site_id", LABEL, "is_test"
    )
