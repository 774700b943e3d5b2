"""Deterministic hashes and pseudo-random values based on row content, independent of partitioning."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, shiftrightunsigned, xxhash64

from tablewright.functions.names import quoted

RANDOM_HASH_BITS = 63


def fingerprint(col_name: str) -> Column:
    """Return a 64-bit hash of the column, preserving nulls.

    Hashing lets sketches accept any column type and count empty strings, which they would otherwise skip.
    """
    return expr(
        f"CASE WHEN {quoted(col_name)} IS NOT NULL THEN xxhash64({quoted(col_name)}) END"
    )


def seeded_hash(col_names: Iterable[str], seed: int, salt: str) -> Column:
    """Hash the given columns to a uniformly distributed integer in ``[0, 2 ** RANDOM_HASH_BITS)``.

    Rows with equal values get the same hash, and different seeds or salts give independent hashes.
    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    # xxhash64 skips nulls, so (null, 5) and (5, null) would always collide without the isnull flags.
    fields_sql = ", ".join(f"{name}, isnull({name})" for name in map(quoted, col_names))
    return shiftrightunsigned(
        xxhash64(lit(f"{salt}:{seed}"), expr(f"struct({fields_sql})")),
        64 - RANDOM_HASH_BITS,
    )
