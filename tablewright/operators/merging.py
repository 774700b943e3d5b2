"""Deduplication by key and upserts into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from tablewright.operators.joins import lookup_join


def latest_by_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``. Map-side partial aggregation avoids skew from hot keys."""
    return (
        df.groupBy(key)
        .agg(max_by(struct("*"), struct(*order)).alias("latest"))
        .select("latest.*")
    )


def upsert(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return ``updates_df`` plus the target rows with no matching key. ``updates_df`` must have one row per key."""
    return updates_df.unionByName(
        lookup_join(target_df, updates_df.select(key), key, "left_anti")
    )
