"""Monthly subscriber extracts: loading and cleaning."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.names import columns_of_type
from tablewright.operators.cleaning import clean_table
from tablewright.operators.drift import column_drift
from tablewright.plans.results import JobResult, log_and_build_result
from tablewright.sources.inference import infer_columns, inferred_schema, type_drift
from tablewright.sources.records import TextLayout, read_records
from tablewright.sources.tables import create_local_dataframe, read_table, table_path

logger = logging.getLogger(__name__)

# The 18 columns of an extract, in file order.
SUBSCRIBER_SCHEMA = StructType(
    [
        StructField("subscriber_id", LongType()),
        *(StructField(name, IntegerType()) for name in ("age", "annual_income")),
        *(
            StructField(name, StringType())
            for name in ("service_area", "education", "occupation")
        ),
        *(
            StructField(name, StringType())
            for name in ("contract_type", "plan_code", "uses_internet")
        ),
        StructField("tenure_months", IntegerType()),
        *(
            StructField(name, DoubleType())
            for name in ("monthly_bill", "unpaid_balance")
        ),
        *(
            StructField(name, DoubleType())
            for name in ("call_minutes", "call_drop_rate")
        ),
        *(
            StructField(name, IntegerType())
            for name in ("complaints", "churn", "year", "month")
        ),
    ]
)
EXTRACT_FILE_LAYOUT = TextLayout(SUBSCRIBER_SCHEMA, header=True, quoting=True)

ID = "subscriber_id"
LABEL = "churn"
PERIOD_COLUMNS = ("year", "month")


def subscribers_path(tables: str) -> str:
    return table_path(tables, "subscribers")


def extracts_path(tables: str) -> str:
    return table_path(tables, "subscriber_csv_lines")


def read_stored_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored extracts from the ``tables`` directory without cleaning them."""
    return read_table(spark, subscribers_path(tables), SUBSCRIBER_SCHEMA)


def clean_subscribers(
    subscribers: DataFrame, string_fill_value: str | None = None
) -> DataFrame:
    """Deduplicate rows, drop the reporting period columns and fill missing numeric values with 0."""
    return clean_table(subscribers, drop=PERIOD_COLUMNS, text=string_fill_value)


def numeric_features(subscribers: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns."""
    return columns_of_type(
        subscribers, NumericType, exclude=(ID, LABEL, *PERIOD_COLUMNS)
    )


def categorical_features(subscribers: DataFrame) -> list[str]:
    """Return the names of the categorical (string) feature columns."""
    return columns_of_type(
        subscribers, StringType, exclude=(ID, LABEL, *PERIOD_COLUMNS)
    )


def load_extracts(
    spark: SparkSession, extracts: str, as_inferred: bool = False
) -> JobResult:
    """Load subscriber CSV files with headers and report columns whose inferred type differs from the schema.

    Types are inferred from all rows, but the output uses the expected schema so that a single malformed
    value cannot make a numeric column categorical. Set ``as_inferred`` to use the inferred names and types
    instead, for extracts with different columns.
    """
    columns = infer_columns(spark, extracts)
    schema = inferred_schema(columns) if as_inferred else SUBSCRIBER_SCHEMA
    drift = type_drift(columns, schema)
    if drift:
        logger.warning(
            "Inferred types differ from the expected ones in %s: %s", extracts, drift
        )
    return log_and_build_result(
        read_records(spark, extracts, replace(EXTRACT_FILE_LAYOUT, schema=schema)),
        type_drift=drift,
    )


def measure_drift(spark: SparkSession, subscribers: str, extracts: str) -> JobResult:
    """Measure feature drift between new subscriber files and the stored extracts used to train the churn model."""
    baseline_df = clean_subscribers(read_table(spark, subscribers, SUBSCRIBER_SCHEMA))
    current_df = clean_subscribers(read_records(spark, extracts, EXTRACT_FILE_LAYOUT))
    drift_df = column_drift(
        baseline_df,
        current_df,
        numeric_features(baseline_df),
        categorical_features(baseline_df),
    )
    return JobResult(drift_df.withColumnRenamed("column_name", "feature"))


def extract_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Return the drift metrics from :func:`measure_drift`. Large distances mean the churn model needs retraining."""
    return measure_drift(spark, subscribers_path(tables), extracts_path(tables)).rows


def extract_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Return the name, inferred type, and non-missing and missing counts of each column in the delivered files."""
    rows = [
        (
            column_no,
            column.name,
            column.data_type.simpleString(),
            column.n_values,
            column.n_missing,
        )
        for column_no, column in enumerate(
            infer_columns(spark, extracts_path(tables)), start=1
        )
    ]
    schema = "column_no int, column_name string, data_type string, n_values bigint, n_missing bigint"
    return create_local_dataframe(spark, rows, schema)


def extract_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the typed records from :func:`load_extracts`."""
    return load_extracts(spark, extracts_path(tables)).rows


def cleaned_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Read the stored extracts and apply :func:`clean_subscribers`."""
    return clean_subscribers(read_stored_subscribers(spark, tables))
