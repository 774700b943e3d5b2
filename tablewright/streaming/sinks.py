"""Streaming sinks that write to durable tables.

Each query's checkpoint is stored in ``_checkpoint`` inside the table directory, which keeps the two in sync.
A query restarted with the same location resumes from that checkpoint.

By default, each sink processes all available files and then returns. If ``poll_seconds`` is set, it polls
for new files at that interval until the query is stopped.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter

from tablewright.operators.merging import upsert
from tablewright.sources.tables import read_table
from tablewright.streaming.tables import CHECKPOINT_FOLDER, AppendTable, KeyedTable

# RocksDB keeps unbounded state on disk, and changelog checkpointing uploads only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_rows(
    stream_df: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    poll_seconds: float | None = None,
) -> DataFrame:
    """Append every row to a Parquet table, and return the table."""
    writer = _build_stream_writer(stream_df, location, poll_seconds).format("parquet")
    writer.start(location, partitionBy=list(partition_by) or None).awaitTermination()
    return read_table(stream_df.sparkSession, location, stream_df.schema)


def append_to_named_table(
    stream_df: DataFrame, name: str, location: str, poll_seconds: float | None = None
) -> DataFrame:
    """Append every row to the catalog table ``name``, stored as Parquet at ``location``, and return the table."""
    spark = stream_df.sparkSession
    _build_stream_writer(stream_df, location, poll_seconds).toTable(
        name, format="parquet", path=location
    ).awaitTermination()
    spark.catalog.refreshTable(name)
    return spark.table(name)


def append_deduplicated(
    stream_df: DataFrame, location: str, poll_seconds: float | None = None
) -> DataFrame:
    """Append each distinct row once, no matter how late its duplicates arrive, and return the table.

    There is no watermark, so the state holds every distinct row. Deduplication uses an aggregation because
    streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation combines
    them map-side first.
    """
    table = AppendTable(stream_df.sparkSession, location, stream_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df.filter("_is_new"), batch_id)

    # In a streaming query, current_timestamp is the micro-batch timestamp, which is unchanged on replay.
    grouped = stream_df.withColumn("_seen", current_timestamp()).groupBy(
        *stream_df.columns
    )
    _run_update_query(
        grouped.agg((F.min("_seen") == F.max("_seen")).alias("_is_new")),
        location,
        append_batch,
        poll_seconds,
    )
    return table.read()


def upsert_aggregate(
    aggregate_df: DataFrame, table: KeyedTable, poll_seconds: float | None = None
) -> DataFrame:
    """Upsert a streaming aggregation's latest row for each key into a table, and return the table."""

    def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return upsert(
            *(
                df.withColumn("_key", struct(*table.keys))
                for df in (existing_df, updates_df)
            ),
            "_key",
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_id, upsert_rows)

    _run_update_query(aggregate_df, table.location, merge_batch, poll_seconds)
    return table.read()


def upsert_with_merge(
    stream_df: DataFrame,
    table: KeyedTable,
    merge_fn: Callable[[DataFrame], DataFrame],
    poll_seconds: float | None = None,
) -> DataFrame:
    """Upsert each micro-batch by applying ``merge_fn`` to its keys' new and existing rows, and return the table.

    Use this for results with many rows per key. The table itself is the state, so no key has to fit in one task.
    ``merge_fn`` also receives the rows of other keys in the same buckets and must return them unchanged.
    """

    def merge_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return merge_fn(updates_df.unionByName(existing_df.select(*updates_df.columns)))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, batch_id, merge_rows)

    _build_stream_writer(stream_df, table.location, poll_seconds).foreachBatch(
        merge_batch
    ).start().awaitTermination()
    return table.read()


def _build_stream_writer(
    stream_df: DataFrame, location: str, poll_seconds: float | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{location.rstrip('/')}/{CHECKPOINT_FOLDER}"
    )
    if poll_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{poll_seconds} seconds")


def _run_update_query(
    aggregate_df: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    poll_seconds: float | None,
) -> None:
    with _use_rocksdb_state_store(aggregate_df.sparkSession):
        query = (
            _build_stream_writer(aggregate_df, location, poll_seconds)
            .outputMode("update")
            .foreachBatch(write_batch)
            .start()
        )
    query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store configs, without overriding any that the user has set.

    A query copies the session config when it starts, so the configs can be unset afterwards.
    """
    missing_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
