"""Event rates by group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright.functions.numbers import safe_divide


def rate_by(
    df: DataFrame, keys: Sequence[str], event_col: str, rate_col: str, per: str = "*"
) -> DataFrame:
    """Compute ``n_rows``, ``<event_col>_sum`` and ``rate_col`` per group. Supports batch and streaming DataFrames.

    The rate is the event sum divided by the non-null count of the column ``per``, or by the row count by default.
    It is null if the denominator is zero or all event values are null.
    """
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.sum(event_col).alias(f"{event_col}_sum"),
        safe_divide(F.sum(event_col), count(per)).alias(rate_col),
    )
