"""Categorical column detection and index encoding.

Values are compared and sorted as strings, by code point, so ``"10"`` comes before ``"9"``.
"""

from collections.abc import Mapping, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import IntegerType, StringType

from tablewright.functions.literals import index_in_list
from tablewright.functions.names import column, columns_of_type, quoted
from tablewright.operators.joins import lookup_join
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.profiling import find_high_cardinality_columns, value_counts

# Maps each column name to its values in code order.
Categories = dict[str, list[str | None]]

# Up to this cardinality, a column's codes are embedded in the query plan; above it, a lookup join is used.
MAX_EMBEDDED = 256

_MAX_CODE = 2**31 - 1


class CodeOrder(Enum):
    """The order in which a column's values are assigned codes, starting from 0."""

    FREQUENCY = "commonest first, ties by text"
    ALPHABET = "by text"

    def sort_keys(self) -> list[Column]:
        """Return the sort expressions over the ``category`` and ``n_rows`` columns of :func:`category_counts`."""
        by_category = asc_nulls_last("category")
        return (
            [desc("n_rows"), by_category]
            if self is CodeOrder.FREQUENCY
            else [by_category]
        )


def category_counts(
    df: DataFrame,
    columns: Sequence[str],
    sums: Sequence[str] = (),
    count_null: bool = False,
) -> DataFrame:
    """Return ``n_rows``, and ``<name>_sum`` for each of ``sums``, grouped by ``column_name`` and ``category``."""
    sum_exprs = [F.sum(column(name)).alias(f"{name}_sum") for name in sums]
    return value_counts(
        df, columns, *sum_exprs, count_null=count_null
    ).withColumnRenamed("value", "category")


def top_categories(
    counts: DataFrame,
    columns: Sequence[str],
    n: int,
    order: CodeOrder = CodeOrder.FREQUENCY,
) -> Categories:
    """Collect the top ``n`` values of each column from its :func:`category_counts`."""
    categories: Categories = {name: [] for name in columns}
    for _, name, category in sorted(
        _rank_top_categories(counts, n, order)
        .select("code", "column_name", "category")
        .collect()
    ):
        categories[name].append(category)
    return categories


def all_categories(
    counts: DataFrame, columns: Sequence[str], order: CodeOrder = CodeOrder.FREQUENCY
) -> Categories:
    """Collect every value of each column from its :func:`category_counts`, for models that need the full vocabulary."""
    return top_categories(counts, columns, _MAX_CODE, order)


def select_categoricals(
    df: DataFrame, max_cardinality: int, exclude: Sequence[str] = ()
) -> Categories:
    """Return the categories of the string and int columns with at most ``max_cardinality`` distinct non-null values.

    Values are ordered by descending frequency. String columns come before int columns, each sorted by ascending
    cardinality and then in schema order.
    """
    columns = _prefilter_by_cardinality(df, max_cardinality, exclude)
    categories = top_categories(
        category_counts(df, columns), columns, max_cardinality + 1
    )
    int_columns = columns_of_type(df, IntegerType)
    columns.sort(key=lambda name: (name in int_columns, len(categories[name])))
    return {
        name: categories[name]
        for name in columns
        if len(categories[name]) <= max_cardinality
    }


def categorical_counts(
    df: DataFrame,
    max_cardinality: int,
    exclude: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Return :func:`category_counts` and a frequency ``code`` for the columns chosen by :func:`select_categoricals`."""
    counts = category_counts(
        df, _prefilter_by_cardinality(df, max_cardinality, exclude), sums
    )
    ranked_df = _rank_top_categories(counts, max_cardinality + 1, CodeOrder.FREQUENCY)
    last_code = F.max("code").over(Window.partitionBy("column_name"))
    return (
        ranked_df.withColumn("last_code", last_code)
        .filter(col("last_code") < max_cardinality)
        .drop("last_code")
    )


def unseen_categories(df: DataFrame, known_categories: Categories) -> DataFrame:
    """Return :func:`category_counts` for the values in ``df`` that are not in ``known_categories``."""

    def keep_if_unseen(name: str) -> Column:
        is_unseen = index_in_list(df, name, known_categories[name]) == len(
            known_categories[name]
        )
        return when(is_unseen, column(name).cast("string")).alias(name)

    return category_counts(
        df.select(*map(keep_if_unseen, known_categories)), list(known_categories)
    )


def code_table(
    df: DataFrame, input_col: str, order: CodeOrder = CodeOrder.FREQUENCY
) -> DataFrame:
    """Return ``category``, ``n_rows`` and a consecutive bigint ``code`` for one column of any cardinality."""
    values_df = df.select(column(input_col).cast("string").alias("category")).filter(
        "category IS NOT NULL"
    )
    return add_row_numbers(
        values_df.groupBy("category").agg(count("*").alias("n_rows")),
        order.sort_keys(),
        "code",
        0,
    )


def encode_columns(
    df: DataFrame, output_cols: Mapping[str, str], order: CodeOrder
) -> DataFrame:
    """Encode columns as int codes. ``output_cols`` maps each input column to its output column, which may be the same.

    Null gets the code after the last value's. ``df`` is scanned more than once.
    """
    columns = list(output_cols)
    categories = top_categories(
        category_counts(df, columns), columns, MAX_EMBEDDED + 1, order
    )
    low_cardinality_cols = [
        name for name in columns if len(categories[name]) <= MAX_EMBEDDED
    ]
    encoded_df = df.withColumns(
        {
            output_cols[name]: index_in_list(df, name, categories[name])
            for name in low_cardinality_cols
        }
    )
    for name in columns:
        if name not in low_cardinality_cols:
            encoded_df = _join_codes(
                encoded_df, name, output_cols[name], code_table(df, name, order)
            )
    return encoded_df.select(
        *map(quoted, dict.fromkeys([*df.columns, *output_cols.values()]))
    )


def _join_codes(
    df: DataFrame, input_col: str, output_col: str, codes: DataFrame
) -> DataFrame:
    keyed_df = df.withColumn("_category", column(input_col).cast("string"))
    joined_df = lookup_join(
        keyed_df,
        codes.selectExpr("category AS _category", "code AS _code"),
        "_category",
        "left",
    )
    return joined_df.withColumn(
        output_col, coalesce("_code", lit(codes.count())).cast("int")
    ).drop("_category", "_code")


def _rank_top_categories(counts: DataFrame, n: int, order: CodeOrder) -> DataFrame:
    # Spark applies the rank filter in each task before the shuffle, so each task shuffles at most n values
    # per column, regardless of cardinality.
    rank = row_number().over(
        Window.partitionBy("column_name").orderBy(*order.sort_keys())
    )
    return (
        counts.withColumn("code", rank)
        .filter(col("code") <= n)
        .withColumn("code", col("code") - 1)
    )


def _prefilter_by_cardinality(
    df: DataFrame, max_cardinality: int, exclude: Sequence[str]
) -> list[str]:
    """Return the candidate columns, skipping those clearly over the limit to avoid shuffling their values."""
    columns = columns_of_type(df, StringType, IntegerType, exclude=exclude)
    high_cardinality_cols = find_high_cardinality_columns(df, columns, max_cardinality)
    return [name for name in columns if name not in high_cardinality_cols]
