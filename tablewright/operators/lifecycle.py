"""Operators for logs that record operating cycles per entity, such as an engine.

To tolerate skew, these operators aggregate per entity and join the result back instead of using a window
partitioned by entity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tablewright.operators.joins import lookup_join
from tablewright.operators.merging import latest_by_key
from tablewright.operators.ordering import Pairing, join_by_position


def last_cycles(log: DataFrame, entity: str = "id", cycle: str = "cycle") -> DataFrame:
    """Return the ``last_cycle`` of each non-null entity, or null if all its cycles are null."""
    return (
        log.filter(col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.max(cycle).alias("last_cycle"))
    )


def cycles_to_last(cycle: str = "cycle") -> Column:
    """Return ``last_cycle`` minus the row's cycle, as a bigint to avoid overflow."""
    return col("last_cycle").cast("bigint") - col(cycle)


def with_remaining_life(
    log: DataFrame, entity: str = "id", cycle: str = "cycle", name: str = "rul"
) -> DataFrame:
    """Add the remaining useful life (RUL) in cycles, assuming each entity fails at its last cycle.

    Rows with a null entity are dropped.
    """
    joined = lookup_join(log, last_cycles(log, entity, cycle), entity)
    return joined.select(*log.columns, cycles_to_last(cycle).alias(name))


def last_observations(
    log: DataFrame, entity: str = "id", cycle: str = "cycle", keep_ties: bool = True
) -> DataFrame:
    """Return the rows at each entity's last cycle. If ``keep_ties`` is false, keep only the one that sorts last."""
    log = log.dropna(subset=[entity, cycle])
    if not keep_ties:
        return latest_by_key(
            log, entity, [cycle, *(name for name in log.columns if name != cycle)]
        )
    joined = lookup_join(log, last_cycles(log, entity, cycle), entity)
    return joined.filter(col(cycle) == col("last_cycle")).select(*log.columns)


def label_by_position(
    log: DataFrame,
    labels: DataFrame,
    label_order: Sequence[str],
    entity: str = "id",
    cycle: str = "cycle",
) -> Pairing:
    """Join the k-th smallest entity and its ``last_cycle`` to the k-th label. Entity IDs may have gaps."""
    pairing = join_by_position(
        last_cycles(log, entity, cycle), [entity], labels, label_order
    )
    return pairing._replace(pairs=pairing.pairs.drop(*label_order))


def lifetimes(
    log: DataFrame, is_valid: Column, entity: str = "id", cycle: str = "cycle"
) -> DataFrame:
    """Return each non-null entity's last cycle and its counts of missing cycles, duplicate cycles and invalid rows."""
    cycle_counts = (
        log.filter(col(entity).isNotNull())
        .groupBy(entity, cycle)
        .agg(count("*").alias("copies"), count_if(~is_valid).alias("unusable"))
    )
    return cycle_counts.groupBy(entity).agg(
        F.max(cycle).alias("max_cycle"),
        F.sum("copies").alias("n_rows"),
        count(cycle).alias("n_cycles"),
        (greatest(F.max(cycle), lit(0)) - count_if(col(cycle) >= 1)).alias(
            "n_lost_cycles"
        ),
        count_if(col(cycle).isNotNull() & (col("copies") > 1)).alias(
            "n_repeated_cycles"
        ),
        F.sum("unusable").alias("n_unusable"),
    )
