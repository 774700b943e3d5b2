"""Per-column statistics for wide tables. Each column is read once, regardless of the number of columns."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    covar_pop,
    expr,
    get,
    inline,
    isnull,
    map_from_arrays,
    pmod,
    spark_partition_id,
    stddev_pop,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from tablewright.functions.hashing import fingerprint
from tablewright.functions.literals import array_literal
from tablewright.functions.names import quoted
from tablewright.functions.numbers import all_finite, safe_divide
from tablewright.sources.tables import create_local_dataframe

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%; low-cardinality sketches are compact and nearly exact.
SKETCH_BITS = 14

# Global sketches are pre-merged in this many groups, so no single task has to merge one per input split.
MERGE_GROUPS = 64


def melt(df: DataFrame, columns: Sequence[str], as_type: str) -> DataFrame:
    """Unpivot ``columns``: repeat each row per column, adding ``column_name`` and its ``value`` cast to ``as_type``.

    NaN becomes null.
    """
    return _with_column_name(_stack(df, columns, as_type), columns)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    count_null: bool = True,
    as_type: str = "string",
) -> DataFrame:
    """Compute ``n_rows`` and any extra ``aggregates`` per ``column_name`` and ``value``, treating NaN as null.

    Columns of the same type share a scan and are grouped in that type. Only distinct values are cast to ``as_type``.
    """
    dtypes, columns_by_type = dict(df.dtypes), {}
    for name in columns:
        columns_by_type.setdefault(dtypes[name], []).append(name)

    def count_values(data_type: str, same_type_columns: Sequence[str]) -> DataFrame:
        values = _stack(df, same_type_columns, data_type)
        if not count_null:
            values = values.filter("_value IS NOT NULL")
        counts = values.groupBy("_column_no", "_value").agg(
            count("*").alias("n_rows"), *aggregates
        )
        return _with_column_name(
            counts.withColumn("_value", col("_value").cast(as_type)), same_type_columns
        )

    count_dfs = [count_values(*entry) for entry in columns_by_type.items()] or [
        count_values(as_type, [])
    ]
    return reduce(lambda left, right: left.union(right), count_dfs)


def fill_missing_profile_rows(
    profile: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Return ``profile`` with a row for each ``column_name`` in ``columns``, including columns with no values.

    Nulls in the count columns listed in ``zero`` are filled with 0.
    """
    columns_df = create_local_dataframe(
        profile.sparkSession, zip(columns), "column_name string"
    )
    return columns_df.join(profile, "column_name", "left").fillna(0, list(zero))


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``data_type``, ``n_missing`` (null or NaN) and exact ``n_distinct`` of the other values."""
    by_column = value_counts(df, columns).groupBy("column_name")
    profile = by_column.agg(
        F.sum(when(isnull("value"), col("n_rows"))).alias("n_missing"),
        count("value").alias("n_distinct"),
    )
    type_map = map_from_arrays(
        array_literal(columns, "string"), _type_names(df, columns)
    )
    count_columns = ["n_missing", "n_distinct"]
    return fill_missing_profile_rows(profile, columns, zero=count_columns).select(
        "column_name", type_map[col("column_name")].alias("data_type"), *count_columns
    )


def approx_distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's ``data_type``, exact ``n_values`` and ``approx_distinct``, ignoring nulls.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    indices = range(len(columns))
    hashes = df.select(*(fingerprint(columns[i]).alias(f"hash_{i}") for i in indices))
    partial_aggs = hashes.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        *(expr(f"count(hash_{i}) AS count_{i}") for i in indices),
        *(
            expr(f"hll_sketch_agg(hash_{i}, {SKETCH_BITS}) AS sketch_{i}")
            for i in indices
        ),
    )
    counts_sql = ", ".join(f"coalesce(sum(count_{i}), 0)" for i in indices)
    estimates_sql = ", ".join(
        f"hll_sketch_estimate(hll_union_agg(sketch_{i}, true))" for i in indices
    )
    totals = partial_aggs.select(
        array_literal(columns, "string").alias("column_name"),
        _type_names(df, columns).alias("data_type"),
        expr(f"array({counts_sql}) AS n_values"),
        expr(f"array({estimates_sql}) AS approx_distinct"),
    )
    return totals.select(inline(arrays_zip(*totals.columns)))


def find_high_cardinality_columns(
    df: DataFrame, columns: Sequence[str], max_distinct: int
) -> set[str]:
    """Return columns certain to exceed ``max_distinct`` distinct non-null values; borderline ones may be missed.

    Each value is hashed to one bit of a small bitmap, so the number of set bits is a lower bound on cardinality.
    This costs little more than the scan, and no values are shuffled.
    """
    if not columns:
        return set()
    n_words = math.ceil(2 * (max_distinct + 1) / 64)
    bits = df.select(
        *(
            pmod(fingerprint(name), 64 * n_words).alias(f"bit_{i}")
            for i, name in enumerate(columns)
        )
    )

    def bit_count_sql(bit: str) -> str:
        words = (
            f"bit_or(if({bit} div 64 = {word}, shiftleft(1L, int({bit} % 64)), 0L))"
            for word in range(n_words)
        )
        return f"coalesce({' + '.join(f'bit_count({word})' for word in words)}, 0)"

    lower_bounds = bits.selectExpr(*map(bit_count_sql, bits.columns)).first()
    return {
        name
        for name, lower_bound in zip(columns, lower_bounds)
        if lower_bound > max_distinct
    }


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's finite and missing counts, and the distinct count, range and mean of its finite values."""
    is_finite = all_finite(["value"])
    n_rows = col("n_rows")
    value = when(is_finite, col("value"))
    n_values = F.sum(when(is_finite, n_rows))
    by_column = value_counts(df, columns, as_type="double").groupBy("column_name")
    profile = by_column.agg(
        n_values.alias("n_values"),
        F.sum(when(~is_finite, n_rows)).alias("n_missing"),
        count(value).alias("n_distinct"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        safe_divide(F.sum(value * n_rows), n_values).alias("mean_value"),
    )
    return fill_missing_profile_rows(
        profile, columns, zero=["n_values", "n_missing", "n_distinct"]
    )


def correlation_profile(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's Pearson ``correlation`` with ``target`` over the ``n_values`` rows where both are finite.

    The correlation is null if either column is constant.
    """
    pairs = melt(df, columns, "double").filter(all_finite(["value", target]))
    correlation = safe_divide(
        covar_pop("value", target), stddev_pop("value") * stddev_pop(target)
    )
    profile = pairs.groupBy("column_name").agg(
        count("*").alias("n_values"), correlation.alias("correlation")
    )
    return fill_missing_profile_rows(profile, columns, zero=["n_values"])


def _stack(df: DataFrame, columns: Sequence[str], as_type: str) -> DataFrame:
    def value_sql(name: str) -> str:
        is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
        value = (
            f"CASE WHEN NOT isnan({quoted(name)}) THEN {quoted(name)} END"
            if is_float
            else quoted(name)
        )
        return f"CAST({value} AS {as_type})"

    array_sql = f"CAST(array({', '.join(map(value_sql, columns))}) AS array<{as_type}>)"
    return df.selectExpr("*", f"posexplode({array_sql}) AS (_column_no, _value)")


def _with_column_name(stacked: DataFrame, columns: Sequence[str]) -> DataFrame:
    other_columns = stacked.drop("_column_no", "_value", "column_name", "value").columns
    column_name = get(array_literal(columns, "string"), "_column_no")
    return stacked.select(
        column_name.alias("column_name"),
        col("_value").alias("value"),
        *map(quoted, other_columns),
    )


def _type_names(df: DataFrame, columns: Sequence[str]) -> Column:
    return array_literal(
        [df.schema[name].dataType.simpleString() for name in columns], "string"
    )
