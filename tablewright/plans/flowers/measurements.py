"""Loading and feature preparation for flower measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from tablewright.functions.numbers import all_finite
from tablewright.operators.categories import CodeOrder, encode_columns
from tablewright.sources.records import TextLayout, read_records
from tablewright.sources.tables import read_table, table_path

# The five columns of a measurement file, in file order; lengths are in centimetres.
FLOWER_SCHEMA = StructType(
    [
        *(
            StructField(name, FloatType())
            for name in ("sepal_length", "sepal_width", "petal_length", "petal_width")
        ),
        StructField("class", StringType()),
    ]
)
FLOWER_FILE_LAYOUT = TextLayout(FLOWER_SCHEMA)

*MEASUREMENTS, LABEL = FLOWER_SCHEMA.names


def measurement_files_path(tables: str) -> str:
    return table_path(tables, "flower_csv_lines")


def read_stored_flowers(spark: SparkSession, tables: str) -> DataFrame:
    """Read the unfiltered ``flowers`` table from the ``tables`` directory."""
    return read_table(spark, table_path(tables, "flowers"), FLOWER_SCHEMA)


def filter_valid_flowers(flowers_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null class and four finite measurements."""
    return flowers_df.filter(all_finite(MEASUREMENTS) & col(LABEL).isNotNull())


def flower_records(spark: SparkSession, tables: str) -> DataFrame:
    """Read all records from the raw, headerless measurement files."""
    return read_records(spark, measurement_files_path(tables), FLOWER_FILE_LAYOUT)


def featurized_flowers(spark: SparkSession, tables: str) -> DataFrame:
    """Return each valid row's feature vector, with its class label-encoded in frequency and alphabetical order."""
    flowers_df = filter_valid_flowers(read_stored_flowers(spark, tables))
    flowers_df = encode_columns(
        flowers_df, {LABEL: "frequency_label"}, CodeOrder.FREQUENCY
    )
    flowers_df = encode_columns(
        flowers_df, {LABEL: "alphabetical_label"}, CodeOrder.ALPHABET
    )
    features = array(*MEASUREMENTS).cast("array<double>").alias("features")
    return flowers_df.select(features, LABEL, "frequency_label", "alphabetical_label")
