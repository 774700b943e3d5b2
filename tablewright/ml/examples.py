"""Training data preparation for iterative learners that make hundreds of passes over the data.

An *example* is a deduplicated row weighted by ``n_copies``, equivalent in training to that many identical rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, expr, xxhash64

from tablewright.functions.names import quoted
from tablewright.session import with_min_shuffle_partitions
from tablewright.workspace import cut_lineage

WEIGHT = "n_copies"

# Below the minimum, task overhead dominates; above the maximums, cached rows cause memory pressure.
# Boosting caches about 35 bytes per value of an example, and each task reads its whole partition on every pass.
_MIN_ROWS_PER_TASK = 12_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 4_000_000

# Duplicates across input splits are only merged after the shuffle, so size it by input rows, not distinct examples.
_MAX_VALUES_PER_MERGE = 16_000_000


class EmptyTrainingSetError(ValueError):
    """There are no usable rows to learn from."""


def build_training_examples(
    df: DataFrame, columns: Sequence[str], fits_at_once: int = 1
) -> DataFrame:
    """Deduplicate ``df`` on ``columns`` into weighted examples, materialized once in the shared folder.

    This is lossless, and with categorical or low-cardinality features the example count levels off as the input grows.
    Examples are partitioned and sorted by value, so a fit does not depend on the input's physical layout.
    ``fits_at_once`` is the number of concurrent fits sharing the cluster.
    """
    key_cols = [quoted(name) for name in columns]
    n_rows, n_examples = df.agg(
        count("*"), approx_count_distinct(xxhash64(*key_cols))
    ).first()
    if n_examples == 0:
        raise EmptyTrainingSetError(EmptyTrainingSetError.__doc__)
    cores = math.ceil(df.sparkSession.sparkContext.defaultParallelism / fits_at_once)
    min_tasks = math.ceil(
        n_examples / min(_MAX_ROWS_PER_TASK, _MAX_VALUES_PER_TASK / len(columns))
    )
    # Round up to full waves of tasks so that no core is idle at the end of a pass.
    n_tasks = max(
        min(
            cores * math.ceil(min_tasks / cores),
            math.ceil(n_examples / _MIN_ROWS_PER_TASK),
        ),
        min_tasks,
    )

    def deduplicate(input_df: DataFrame) -> DataFrame:
        deduped_df = input_df.groupBy(*key_cols).agg(count("*").alias(WEIGHT))
        return cut_lineage(
            deduped_df.repartition(n_tasks, *key_cols).sortWithinPartitions(*key_cols)
        )

    # Spark needs only one shuffle when deduplication and training use the same number of partitions.
    return with_min_shuffle_partitions(
        df,
        max(n_tasks, math.ceil(n_rows * len(columns) / _MAX_VALUES_PER_MERGE)),
        deduplicate,
    )


def pad_examples(examples: DataFrame, min_rows: int) -> DataFrame:
    """Pad ``examples`` to at least ``min_rows`` rows with zero-weight copies of one example."""
    n_padding = min_rows and min_rows - examples.count()
    if n_padding <= 0:
        return examples
    return examples.union(
        examples.limit(1).withColumn(
            WEIGHT, expr(f"explode(array_repeat(0L, {n_padding}))")
        )
    )
