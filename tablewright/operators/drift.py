"""Per-column distribution drift between an old and a new table, computed exactly and without binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tablewright.functions.numbers import safe_divide
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.profiling import fill_missing_profile_rows, value_counts
from tablewright.workspace import cut_lineage


def column_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    nominal_cols: Sequence[str],
) -> DataFrame:
    """Return each column's ``kind``, the ``distance`` between its two distributions, and ``n_unseen`` new rows.

    For numeric columns, which must have no missing values, the distance is the Kolmogorov-Smirnov statistic and a
    row is unseen if it falls outside the old range. For nominal columns, where null counts as a category, it is the
    total variation distance and a row is unseen if no old row has its value. The distance is null if either table
    is empty.
    """
    combined_df = cut_lineage(
        old_df.withColumn("_is_new", lit(False)).unionByName(
            new_df.withColumn("_is_new", lit(True))
        )
    )
    count_exprs = [
        count_if(~col("_is_new")).alias("n_old"),
        count_if("_is_new").alias("n_new"),
    ]
    n_old, n_new = combined_df.agg(*count_exprs).first()

    def abs_proportion_diff(old_count_col: str, new_count_col: str) -> Column:
        return F.abs(
            safe_divide(old_count_col, lit(n_old))
            - safe_divide(new_count_col, lit(n_new))
        )

    def aggregate_drift(
        counts: DataFrame, distance: Column, is_unseen: Column
    ) -> DataFrame:
        n_unseen = F.sum(when(is_unseen, col("n_new")))
        return counts.groupBy("column_name").agg(
            distance.alias("distance"), n_unseen.alias("n_unseen")
        )

    numeric_counts = value_counts(
        combined_df, numeric_cols, *count_exprs, as_type="double"
    )
    numeric_counts = with_running_totals(
        numeric_counts, ["value"], ["n_old", "n_new"], by=["column_name"]
    )
    is_new_value = col("n_old") == 0
    is_out_of_range = is_new_value & col("n_old_so_far").isin(0, n_old)
    drift_df = aggregate_drift(
        numeric_counts,
        F.max(abs_proportion_diff("n_old_so_far", "n_new_so_far")),
        is_out_of_range,
    ).union(
        aggregate_drift(
            value_counts(combined_df, nominal_cols, *count_exprs),
            F.sum(abs_proportion_diff("n_old", "n_new")) / 2,
            is_new_value,
        )
    )
    kind = when(col("column_name").isin(list(nominal_cols)), "nominal").otherwise(
        "numeric"
    )
    return fill_missing_profile_rows(
        drift_df, [*numeric_cols, *nominal_cols], zero=["n_unseen"]
    ).select("column_name", kind.alias("kind"), "distance", "n_unseen")
