"""Schema and readers for the impression log and newly delivered impression files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.timecodes import hour_of_day
from tablewright.sources.records import TextLayout, read_records
from tablewright.sources.tables import read_table, table_path

# The 24 columns of an impression, in file order. IDs have 20 digits and would overflow a bigint.
IMPRESSION_SCHEMA = StructType(
    [
        StructField("id", DecimalType(20, 0)),
        *(
            StructField(name, IntegerType())
            for name in ("click", "hour", "c1", "banner_pos")
        ),
        *(
            StructField(name, StringType())
            for name in ("site_id", "site_domain", "site_category")
        ),
        *(
            StructField(name, StringType())
            for name in ("app_id", "app_domain", "app_category")
        ),
        *(
            StructField(name, StringType())
            for name in ("device_id", "device_ip", "device_model")
        ),
        *(
            StructField(name, IntegerType())
            for name in ("device_type", "device_conn_type")
        ),
        *(StructField(f"c{number}", IntegerType()) for number in range(14, 22)),
    ]
)
IMPRESSION_FILE_LAYOUT = TextLayout(IMPRESSION_SCHEMA, header=True)

LABEL = "click"

# A column with more distinct values than this is not used as a categorical feature.
MAX_CATEGORIES = 70


def log_path(tables_dir: str) -> str:
    return table_path(tables_dir, "ad_impressions")


def deliveries_path(tables_dir: str) -> str:
    return table_path(tables_dir, "ad_csv_lines")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet impression log at ``path``, dropping any extra partition columns."""
    return read_table(spark, path, IMPRESSION_SCHEMA).selectExpr(
        *IMPRESSION_SCHEMA.names
    )


def read_stored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the impression log from a directory of tables."""
    return read_log(spark, log_path(tables_dir))


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or compressed impression files with a header row, or from their line archive."""
    return read_records(spark, path, IMPRESSION_FILE_LAYOUT)


def with_hour_of_day(impressions: DataFrame) -> DataFrame:
    """Add ``hr``, the hour of day extracted from the ``hour`` time code."""
    return impressions.withColumn("hr", hour_of_day(col("hour")))
