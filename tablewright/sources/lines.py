"""Line-oriented readers for text sources.

A *source* is a text file, a directory or a glob of text files (plain or compressed), or a *line archive*:
a Parquet table, named ``*.parquet``, that stores such files as ``file_name``, ``line_no`` and ``line``.
Every reader in this module accepts either format and returns the same rows.
"""

import os.path
import re
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substr,
    trim,
    url_decode,
    when,
    xxhash64,
)

from tablewright.operators.joins import lookup_join
from tablewright.session import bind_to_session, clone_session, get_parallelism
from tablewright.sources.folders import list_directory
from tablewright.sources.tables import (
    build_file_stream_reader,
    read_table,
    stream_table,
    to_streaming_path,
)

LINE_SCHEMA = "file_name string, line_no bigint, line string"

# File extensions of non-splittable compression codecs.
_UNSPLITTABLE_FILE_PATTERN = re.compile(r"\.(gz|zst|deflate|snappy|lz4)$")

# A compressed file of this size expands to several times the size of a normal input split.
_LARGE_FILE_BYTES = 128 << 20

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROWS_PER_TASK = 1 << 33


def is_parquet(location: str) -> bool:
    """Return whether ``location`` refers to Parquet data rather than text files, based on its extension."""
    return location.rstrip("/").endswith(".parquet")


def is_blank() -> Column:
    """Return a predicate that is true where ``line`` is empty or contains only spaces."""
    return trim("line") == ""


def filter_body_lines(lines_df: DataFrame, header: bool) -> DataFrame:
    """Drop blank lines from numbered lines and, if ``header`` is set, the first line of each file."""
    return lines_df.filter(
        ~is_blank() & (col("line_no") != 1) if header else ~is_blank()
    )


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read every line of a source as ``file_name``, ``line_no`` (1-based within each file) and ``line``.

    Large files are still read in parallel: lines are counted per split, and a running total of those
    counts gives each split's first line number. File names are relative to their common parent directory.
    """
    if is_parquet(location):
        return read_table(spark, location, LINE_SCHEMA)
    text_df = _build_single_split_session(spark).read.text(location)
    split_key = struct(
        _relative_name(text_df).alias("file_name"), "_metadata.file_block_start"
    )
    lines_df = bind_to_session(
        spark,
        text_df.select(split_key, _line_index_in_split(), "value").toDF(
            "split", "place", "line"
        ),
    )
    counts_df = lines_df.groupBy("split").agg(count("*").alias("n_lines"))
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("split.file_name").orderBy("split.file_block_start")
    )
    offsets_df = counts_df.select(
        "split", (last_line_no - col("n_lines") + 1).alias("first_line_no")
    )
    return lookup_join(lines_df, offsets_df, "split").selectExpr(
        "split.file_name", "first_line_no + place AS line_no", "line"
    )


def read_body_lines(spark: SparkSession, location: str, header: bool) -> DataFrame:
    """Read the non-blank, non-header lines of a source as ``file_name`` and ``line``, in a single pass."""
    if is_parquet(location):
        return filter_body_lines(read_table(spark, location, LINE_SCHEMA), header).drop(
            "line_no"
        )
    text_df = (_build_single_split_session(spark) if header else spark).read.text(
        location
    )
    paths = _list_text_files(text_df)
    if not any(map(_UNSPLITTABLE_FILE_PATTERN.search, paths)):
        return bind_to_session(spark, _select_body_lines(text_df, header))
    # A non-splittable file is decompressed by a single task, so repartition to parallelize parsing and writing.
    # If there are enough files to saturate the cluster, only the large ones are worth a shuffle.
    min_bytes = (
        _LARGE_FILE_BYTES if len(paths) >= spark.sparkContext.defaultParallelism else 0
    )
    needs_repartition = col("_metadata.file_name").rlike(
        _UNSPLITTABLE_FILE_PATTERN.pattern
    ) & (col("_metadata.file_size") >= min_bytes)
    repartitioned_df = _select_body_lines(
        text_df.filter(needs_repartition), header
    ).repartition(get_parallelism(spark))
    return bind_to_session(
        spark,
        repartitioned_df.union(
            _select_body_lines(text_df.filter(~needs_repartition), header)
        ),
    )


def stream_body_lines(
    spark: SparkSession, location: str, header: bool, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the non-blank, non-header lines of a source as ``file_name`` and ``line``, picking up new files."""
    if is_parquet(location):
        return filter_body_lines(
            stream_table(spark, location, LINE_SCHEMA, files_per_batch), header
        ).drop("line_no")
    _reject_parquet_files(list_directory(spark, location))
    return _select_body_lines(
        build_file_stream_reader(spark, files_per_batch).text(
            to_streaming_path(spark, location)
        ),
        header,
    )


def read_first_header(spark: SparkSession, location: str) -> str | None:
    """Return the first line of the first file in name order, or ``None`` if the source is empty."""
    if is_parquet(location):
        headers_df = read_table(spark, location, LINE_SCHEMA).filter("line_no = 1")
        return headers_df.agg(min_by("line", "file_name")).first()[0]
    text_df = spark.read.text(location)
    sort_key = struct(_relative_name(text_df), monotonically_increasing_id())
    first_splits_df = text_df.filter("_metadata.file_block_start = 0").select(
        "value", sort_key.alias("place")
    )
    return first_splits_df.agg(min_by("value", "place")).first()[0]


def _build_single_split_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it so that scans never pack multiple files or splits into one task.

    The split size is fixed, so split boundaries are the same in every scan regardless of the executor count.
    """
    session = clone_session(spark)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _line_index_in_split() -> Column:
    """Return a line's 0-based index within its split, for text read with :func:`_build_single_split_session`."""
    return monotonically_increasing_id() % _ROWS_PER_TASK


def _select_body_lines(text_df: DataFrame, header: bool) -> DataFrame:
    line = when(~_is_first_line(text_df), col("value")) if header else col("value")
    return text_df.select(
        _decode_uri("_metadata.file_name").alias("file_name"), line.alias("line")
    ).filter(~is_blank())


def _is_first_line(text_df: DataFrame) -> Column:
    """Return a predicate that is true for the first line of each file.

    Batch input must be read with :func:`_build_single_split_session`. Spark's CSV reader can skip headers
    too, but it also drops tab-only lines and the line after a blank header.
    """
    is_first_split = col("_metadata.file_block_start") == 0
    if not text_df.isStreaming:
        return is_first_split & (_line_index_in_split() == 0)

    # Streams do not support monotonically_increasing_id, so detect file boundaries in a UDF instead.
    # Only one hash per line is sent to Python; the text stays in the JVM.
    @arrow_udf("boolean")
    def is_new_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = np.zeros(1, np.int64)
        for batch in batches:
            hashes = np.concatenate((hashes[-1:], batch.to_numpy()))
            yield pa.array((hashes[1:] != 0) & (hashes[1:] != hashes[:-1]))

    return is_new_file.asNondeterministic()(
        when(is_first_split, xxhash64("_metadata.file_path")).otherwise(0)
    )


def _list_text_files(text_df: DataFrame) -> list[str]:
    paths = [unquote(urlsplit(uri).path) for uri in text_df.inputFiles()]
    _reject_parquet_files(paths)
    return paths


def _reject_parquet_files(paths: list[str]) -> None:
    parquet_path = next(filter(is_parquet, paths), None)
    if parquet_path:
        raise ValueError(
            f"{parquet_path} is not text. End the location in '.parquet' or '/*.parquet' to read Parquet."
        )


def _relative_name(text_df: DataFrame) -> Column:
    common_dir = os.path.commonprefix(_list_text_files(text_df)).rpartition("/")[0]
    path = regexp_replace(_decode_uri("_metadata.file_path"), "^[^:/]+:(//[^/]*)?", "")
    return substr(path, lit(len(common_dir) + 2))


def _decode_uri(uri_col: str) -> Column:
    return url_decode(replace(col(uri_col), lit("+"), lit("%2B")))
