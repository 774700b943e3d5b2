"""Row blocks stored as NumPy arrays on the executors, for iterative learners that aggregate over them repeatedly."""

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

BLOCK_ROWS = 40_000

# Blocks are already pickled. A serialized storage level would add decompression to every pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_SUM_BATCH_SIZE = 32


def batches_to_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of at least ``BLOCK_ROWS`` rows; the last may be smaller."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def to_block_rdd(df: DataFrame, build_block: Callable[[pa.Table], tuple]) -> RDD:
    """Convert ``df`` to an RDD by applying ``build_block`` to each chunk of rows, without shuffling."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_to_tables(batches):
            yield pa.record_batch({"block": [pickle.dumps(build_block(table))]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def total(partial_sums: RDD) -> np.ndarray:
    """Sum an RDD of same-shaped arrays, pre-aggregating on the executors when there are many partitions."""
    return partial_sums.treeReduce(
        operator.add,
        math.ceil(math.log(max(partial_sums.getNumPartitions(), 2), _SUM_BATCH_SIZE)),
    )
