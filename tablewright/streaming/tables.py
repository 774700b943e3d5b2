"""Plain Parquet tables with exactly-once micro-batch appends and merges."""

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tablewright.sources.folders import (
    as_uri,
    list_directory,
    is_complete,
    mark_complete,
    validate_output_directory,
)
from tablewright.sources.tables import (
    METADATA_FILE_PATTERNS,
    create_local_dataframe,
    write_table,
)
from tablewright.workspace import cut_lineage

N_BUCKETS = 16

# Parquet readers skip directories whose names start with an underscore.
CHECKPOINT_FOLDER = "_checkpoint"
_STAGING_FOLDER = "_staged"


class AppendTable:
    """An append-only table for a single stream, with one directory per micro-batch.

    A batch is committed once Spark has written its success marker.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch idempotently, skipping the write if an earlier attempt already committed it."""
        batch_dir = f"{self.location}/batch={batch_id}"
        if is_complete(self.spark, batch_dir):
            # The rows must still be computed, or a stateful stream would not commit its state for this batch.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_table(batch_df.select(*self.schema.names), batch_dir)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        names = list_directory(self.spark, self.location)
        batch_dirs = [
            f"{self.location}/{name}" for name in names if name.startswith("batch=")
        ]
        return _read_parquet_folders(
            self.spark,
            self.schema,
            [path for path in batch_dirs if is_complete(self.spark, path)],
        )


class KeyedTable:
    """A current-state table, hash-partitioned by key into ``n_buckets`` bucket directories.

    Each micro-batch reads and rewrites only the affected buckets. Their new contents are staged first, so a
    batch replayed after a crash republishes the same rows instead of merging twice. A key may have any number
    of rows, and null is a valid key value. If ``name`` is given, the table is also registered in the Spark catalog.

    The location must be new or contain this table with the same number of buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        name: str | None = None,
        n_buckets: int = N_BUCKETS,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.name = name
        self.n_buckets = n_buckets
        self._bucket = f"bucket_of_{n_buckets}"
        validate_output_directory(
            spark,
            location,
            [
                f"{self._bucket}=*",
                CHECKPOINT_FOLDER,
                _STAGING_FOLDER,
                *METADATA_FILE_PATTERNS,
            ],
        )
        if name:
            self._register(name)

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected buckets with the result of ``merge_fn`` on their existing rows and ``batch_df``."""
        batch_df, staging_dir = (
            cut_lineage(batch_df),
            f"{self.location}/{_STAGING_FOLDER}/buckets",
        )
        if not is_complete(self.spark, staging_dir, f"_batch-{batch_id}"):
            affected_buckets = {
                f"{self._bucket}={bucket_id}"
                for (bucket_id,) in batch_df.select(self._number()).distinct().collect()
            }
            merged_df = merge_fn(self._stored(affected_buckets), batch_df).select(
                *self.schema.names, self._number()
            )
            write_table(
                merged_df.hint("rebalance", self._bucket), staging_dir, [self._bucket]
            )
            mark_complete(self.spark, staging_dir, f"_batch-{batch_id}")
        self._publish(
            self.spark.read.schema(
                f"{self.schema.toDDL()}, {self._bucket} int"
            ).parquet(staging_dir)
        )

    def read(self) -> DataFrame:
        """Read the table as of the last published batch."""
        return self._stored(
            name
            for name in list_directory(self.spark, self.location)
            if name.startswith(self._bucket)
        )

    def _number(self) -> Column:
        return (
            pmod(xxhash64(*self.keys), lit(self.n_buckets))
            .cast("int")
            .alias(self._bucket)
        )

    def _stored(self, buckets: Iterable[str]) -> DataFrame:
        existing_buckets = sorted(
            set(list_directory(self.spark, self.location)).intersection(buckets)
        )
        return _read_parquet_folders(
            self.spark,
            self.schema,
            [f"{self.location}/{name}" for name in existing_buckets],
        )

    def _publish(self, staged_df: DataFrame) -> None:
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self._bucket).parquet(self.location)
        if self.name:
            self.spark.catalog.refreshTable(self.name)

    def _register(self, name: str) -> None:
        table_uri = as_uri(self.spark, self.location)
        if not self.spark.catalog.tableExists(name):
            self.spark.catalog.createTable(
                name,
                unquote(table_uri),
                "parquet",
                self.schema,
                recursiveFileLookup="true",
            )
        metadata_rows = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
        ).collect()
        catalog_uris = [
            as_uri(self.spark, row.data_type)
            for row in metadata_rows
            if row.col_name == "Location"
        ]
        if list(map(urlsplit, catalog_uris)) != [urlsplit(table_uri)]:
            raise ValueError(
                f"The name {name} is taken by a table that does not lie at {self.location}."
            )


def _read_parquet_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema.toDDL())
    )
