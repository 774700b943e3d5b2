"""Limit Python worker memory. Workers are reused and would otherwise retain their peak allocation."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tablewright.llm.arrays import iter_batch_slices

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Spark's default suits narrow rows; with text columns, every task would hold several 64 MB copies off-heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by Arrow and the C allocator to the operating system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap ``func`` to release memory before and after it processes a task's batches."""

    def wrapper(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return wrapper


def split_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split ``batches`` into slices with less than ``max_bytes`` in ``column``, excluding each slice's last row."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
