"""Utilities for managing Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tablewright").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size is a poor estimate of compute cost."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the config, which can be changed without affecting other jobs on ``spark``."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    # A reused session may include application-level configs, which Spark would otherwise refuse to set.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    for key, value in spark.conf.getAll.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to the ``spark`` session.

    A union uses the session of its first input, which here is empty and is optimized out of the plan.
    """
    return (
        spark.range(1)
        .filter("false")
        .select(*(lit(None).alias(name) for name in df.columns))
        .union(df)
    )


def with_min_shuffle_partitions(
    df: DataFrame, min_partitions: int, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to ``df``, using at least ``min_partitions`` partitions for any shuffles it runs eagerly.

    Unlike a ``repartition`` before a ``groupBy``, this preserves map-side partial aggregation.
    """
    spark = df.sparkSession
    if min_partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        return transform(df)
    session = clone_session(spark)
    session.conf.set(SHUFFLE_PARTITIONS_KEY, min_partitions)
    return bind_to_session(spark, transform(bind_to_session(session, df)))


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int | None = None,
) -> list[T]:
    """Run independent actions concurrently so that their jobs share the cluster.

    Results are returned in the order of ``actions``. Job groups and scheduler pools are inherited.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
