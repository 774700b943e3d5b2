"""Sensor logs and ground-truth label files: loading and profiling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import FloatType, IntegerType, LongType, StructField, StructType

from tablewright.functions.numbers import all_finite
from tablewright.operators.lifecycle import lifetimes
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.profiling import numeric_profile
from tablewright.sources.lines import filter_body_lines, read_numbered_lines
from tablewright.sources.records import TextLayout, parse_records, read_records
from tablewright.sources.tables import read_table, table_path

# Setting and sensor columns, in file order after the engine ID and cycle.
CHANNELS = [
    *(f"setting{number}" for number in range(1, 4)),
    *(f"s{number}" for number in range(1, 22)),
]

READING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("cycle", IntegerType()),
        *(StructField(name, FloatType()) for name in CHANNELS),
    ]
)
SENSOR_FILE_LAYOUT = TextLayout(READING_SCHEMA, separator=" ")
LABEL_FILE_LAYOUT = TextLayout(
    StructType([StructField("rul", IntegerType())]), separator=" "
)

# Features for predicting remaining useful life: engine age and four sensors that drift with wear.
FEATURES = ["cycle", "s9", "s11", "s14", "s15"]
LABEL = "rul"

FILE_ORDER = ["file_name", "line_no"]


def train_log_path(tables: str) -> str:
    return table_path(tables, "engine_train")


def holdout_log_path(tables: str) -> str:
    return table_path(tables, "engine_test")


def labels_path(tables: str) -> str:
    return table_path(tables, "engine_label_lines")


def feed_path(tables: str) -> str:
    return table_path(tables, "engine_feed_lines")


def is_valid_reading() -> Column:
    """Return a predicate that is true when all model features are non-null and finite."""
    return all_finite(FEATURES)


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Load readings from space-delimited, headerless sensor files, their line archive or a Parquet table."""
    return read_records(spark, location, SENSOR_FILE_LAYOUT)


def read_labels(spark: SparkSession, location: str) -> DataFrame:
    """Read ``rul`` values from label files, keeping ``file_name`` and ``line_no`` for ordering."""
    return parse_records(
        filter_body_lines(read_numbered_lines(spark, location), header=False),
        LABEL_FILE_LAYOUT,
        keep=FILE_ORDER,
    )


def read_stored_train_log(spark: SparkSession, tables: str) -> DataFrame:
    """Read the run-to-failure log from the ``tables`` directory."""
    return read_table(spark, train_log_path(tables), READING_SCHEMA)


def read_stored_holdout_log(spark: SparkSession, tables: str) -> DataFrame:
    """Read the holdout log from the ``tables`` directory. Each engine's history ends before failure."""
    return read_table(spark, holdout_log_path(tables), READING_SCHEMA)


def feed_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load all readings from the delivered sensor files, whose lines have trailing delimiters."""
    return read_log(spark, feed_path(tables))


def numbered_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Number labels sequentially across all label files, counting unparseable labels but skipping blank lines."""
    return add_row_numbers(
        read_labels(spark, labels_path(tables)), FILE_ORDER, "label_no"
    ).select("label_no", LABEL)


def engine_lifetimes(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each training engine's lifetime and the gaps, duplicates and invalid readings that affect its labels."""
    return lifetimes(read_stored_train_log(spark, tables), is_valid_reading())


def sensor_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each channel's range, mean, and distinct and missing counts to detect constant or faulty sensors."""
    return numeric_profile(read_stored_train_log(spark, tables), CHANNELS)
