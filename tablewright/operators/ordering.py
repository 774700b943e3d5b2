"""Global ordering and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from tablewright.functions.literals import array_literal
from tablewright.operators.joins import lookup_join
from tablewright.session import run_concurrently
from tablewright.workspace import cut_lineage

Order = Sequence[Column | str]


class Pairing(NamedTuple):
    """The result of a positional join, with the row count of each input."""

    pairs: DataFrame
    n_left: int
    n_right: int


def add_row_numbers(
    rows: DataFrame, order: Order, name: str, start: int = 1
) -> DataFrame:
    """Add the bigint column ``name`` with consecutive row numbers in ``order``, beginning at ``start``.

    ``order`` should have no ties. Rows are range-partitioned and numbered within each partition. Only one
    summary row per partition is collected to compute the global offsets.
    """
    return _add_row_numbers_and_count(rows, order, name, start)[0]


def join_by_position(
    left: DataFrame, left_order: Order, right: DataFrame, right_order: Order
) -> Pairing:
    """Join the k-th row of ``left`` to the k-th row of ``right``. Unmatched rows are dropped."""
    sides = [(left, left_order), (right, right_order)]
    (left, n_left), (right, n_right) = run_concurrently(
        left.sparkSession,
        [
            partial(_add_row_numbers_and_count, rows, order, "_position", 1)
            for rows, order in sides
        ],
    )
    return Pairing(left.join(right, "_position").drop("_position"), n_left, n_right)


def with_running_totals(
    rows: DataFrame, order: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<name>_so_far`` (cumulative sum) and ``<name>_total`` for each of ``columns``, within each ``by`` group.

    ``order`` should have no ties within a group. Rows are range-partitioned and summed in parallel; the offsets
    are computed from just one subtotal per partition and group.
    """
    range_key = struct(*by, spark_partition_id().alias("_number"))
    partitioned = cut_lineage(
        rows.repartitionByRange(*by, *order).withColumn("_range", range_key)
    )
    by_group = Window.partitionBy(*(col("_range")[name] for name in by))
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_range",
            *(F.sum(name).over(by_group).alias(f"{name}_total") for name in columns),
            *(
                (F.sum(name).over(by_group.orderBy("_range")) - col(name)).alias(
                    f"{name}_so_far"
                )
                for name in columns
            ),
        )
    )
    by_range = Window.partitionBy("_range").orderBy(*order)
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(by_range)
        for name in columns
    }
    return (
        lookup_join(partitioned, offsets, "_range")
        .withColumns(running_totals)
        .drop("_range")
    )


def sort_rows(rows: DataFrame, order: Order) -> DataFrame:
    """Sort ``rows`` by ``order``, using a unique tiebreaker so that tied rows can span multiple partitions."""
    return (
        cut_lineage(rows.withColumn("_tie", monotonically_increasing_id()))
        .orderBy(*order, "_tie")
        .drop("_tie")
    )


def get_first_rows(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order`` with a leading ``row_no``. Each task emits only its local top ``n``."""
    head = rows.orderBy(*order).limit(n)
    return head.select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")


def _add_row_numbers_and_count(
    rows: DataFrame, order: Order, name: str, start: int
) -> tuple[DataFrame, int]:
    # Range boundaries are sampled, so materialize the sorted rows before counting and numbering them.
    partitioned = cut_lineage(
        rows.orderBy(*order).withColumns(
            {"_range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(count("*"), F.min(name)).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    running_count = 0
    for partition_id, n_rows, first_id in partition_stats:
        offsets[partition_id] = start + running_count - first_id
        running_count += n_rows
    offset = get(array_literal(offsets, "bigint"), "_range")
    return (
        partitioned.withColumn(name, col(name) + offset).drop("_range"),
        running_count,
    )
