"""Read and write Parquet tables, and create small DataFrames from driver-side values."""

from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tablewright.sources.folders import (
    SUCCESS_MARKER,
    as_uri,
    is_file,
    validate_output_directory,
)

# Non-data files that Spark leaves in the output directory after a completed or interrupted write.
METADATA_FILE_PATTERNS = (SUCCESS_MARKER, "_temporary", ".*.crc", ".spark-staging-*")

# By default, a file stream ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Overwrite the whole table and write the success marker, regardless of the cluster's defaults.
_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that takes up to ``files_per_batch`` new files (default: all) per trigger, of any age."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_streaming_path(spark: SparkSession, location: str) -> str:
    """Convert ``location`` to a path that a file stream accepts, even if it is a single file."""
    # File streams require a directory or a glob, so turn a single file name into a glob.
    parent_dir, slash, name = location.rpartition("/")
    return f"{parent_dir}{slash}{{{name}}}" if is_file(spark, location) else location


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new Parquet files, as a stream."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(to_streaming_path(spark, location))
    )


def overwrite_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``location`` with ``df`` and return the written table.

    The location must be new or contain only a table with the same columns and partition layout, and ``df`` must
    not read from it. A mistyped path therefore raises an error instead of causing data loss.
    """
    _validate_overwrite_target(df, location, partition_by)
    write_table(df, location, partition_by)
    return read_table(df.sparkSession, location, df.schema)


def write_table(df: DataFrame, location: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a table without the safety checks of :func:`overwrite_table`, for library-managed paths."""
    df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(location)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as model parameters, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _validate_overwrite_target(
    df: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    spark = df.sparkSession
    data_pattern = f"{partition_by[0]}=*" if partition_by else "part-*.parquet"
    names = validate_output_directory(
        spark, location, [data_pattern, *METADATA_FILE_PATTERNS]
    )
    if not any(fnmatchcase(name, data_pattern) for name in names):
        return
    target_prefix = as_uri(spark, location) + "/"
    if any(input_file.startswith(target_prefix) for input_file in df.inputFiles()):
        raise ValueError(f"Cannot replace {location} with rows that are read from it.")
    existing_files = read_table(spark, location, df.schema).inputFiles()
    if existing_files and set(spark.read.parquet(location).columns) != set(df.columns):
        raise FileExistsError(
            f"{location} holds a table with other columns, which is no earlier output."
        )
