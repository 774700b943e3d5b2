"""Deduplicating rows and filling missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on ``keys``, or on all columns by default; nulls compare as equal.

    Each task deduplicates its partition before the shuffle, so a heavily duplicated row is shuffled once per task.
    """
    return df.dropDuplicates(list(keys)) if keys else df.distinct()


def clean_table(
    df: DataFrame,
    drop: Sequence[str] = (),
    numeric_fill: float = 0,
    text: str | None = None,
) -> DataFrame:
    """Deduplicate rows, then drop the columns in ``drop``, then fill missing values.

    Null and NaN in numeric columns become ``numeric_fill``. Null strings become ``text`` if it is given.
    Duplicates introduced by the last two steps are kept.
    """
    filled_df = deduplicate_rows(df).drop(*drop).fillna(numeric_fill)
    return filled_df if text is None else filled_df.fillna(text)
