"""Skew-resistant joins for data with hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tablewright.functions.names import column, quoted
from tablewright.session import get_parallelism
from tablewright.workspace import cut_lineage

BROADCAST_CONFIG_KEY = "spark.tablewright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Fraction of rows sampled to detect hot keys. It only affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.01


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has one or a few rows per ``key``.

    The lookup table is materialized once and its size estimated. Up to ``spark.tablewright.broadcastBytes`` it is
    broadcast, so ``df`` is not shuffled. Otherwise both sides are shuffled, and each hot key is salted in
    proportion to its frequency in ``df``. Null keys never match, but null fields within a struct key do.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps only rows of its left side; {how!r} does not."
        )
    lookup_df = cut_lineage(lookup_df)
    conf = df.sparkSession.conf
    size = _size_in_bytes(lookup_df)
    threshold = int(conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))
    if size <= threshold:
        return df.join(broadcast(lookup_df), key, how)
    # If the average lookup partition is within the threshold, use a shuffle hash join to avoid sorting.
    partition_size = size / int(conf.get("spark.sql.shuffle.partitions"))
    return _salted_join(
        df,
        lookup_df,
        key,
        how,
        "shuffle_hash" if partition_size <= threshold else "merge",
    )


def _size_in_bytes(df: DataFrame) -> int:
    row_size = " + ".join(
        _size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"sum(8L + {row_size})").first()[0] or 0


def _size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, (ArrayType, MapType)):
        return f"16 + 4L * coalesce(octet_length(string({expr})), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({expr}), 0)"
    return "16"


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, join_hint: str
) -> DataFrame:
    hot_keys = broadcast(_find_hot_keys(df, key))

    def with_fanout(side_df: DataFrame) -> DataFrame:
        joined = side_df.join(hot_keys, column(key).eqNullSafe(col("_hot_key")), "left")
        return joined.drop("_hot_key").fillna(1, "_fanout")

    # Salt by input partition ID: it also spreads exact duplicates and is stable across task retries.
    salted = with_fanout(df).withColumn("_salt", spark_partition_id() % col("_fanout"))
    replicated = with_fanout(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_fanout") - 1))
    )
    return (
        salted.drop("_fanout")
        .join(replicated.drop("_fanout").hint(join_hint), [key, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with more rows than an average task. There are always fewer hot keys than tasks."""
    sampled_keys = df.select(column(key).alias("_hot_key")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    counts = cut_lineage(sampled_keys.groupBy("_hot_key").count())
    rows_per_task = max(
        (counts.agg(F.sum("count")).first()[0] or 0) / get_parallelism(df.sparkSession),
        1,
    )
    hot_keys = counts.filter(col("count") > rows_per_task)
    return hot_keys.select(
        "_hot_key", ceil(col("count") / rows_per_task).cast("int").alias("_fanout")
    )
