"""Lookup lists embedded in the query plan as literals to avoid a join."""

import json
import re
from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, from_json, get, lit, pmod
from pyspark.sql.types import IntegralType

from tablewright.functions.names import column

_PLAIN_DECIMAL = re.compile("0|-?[1-9][0-9]{0,17}")

# Longer lists are split into hash buckets instead of being searched linearly.
_MAX_LINEAR_SEARCH_SIZE = 256


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array from a single JSON literal, which the optimiser constant-folds."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def index_in_list(df: DataFrame, col_name: str, values: Sequence[str | None]) -> Column:
    """Return the 0-based index of the column's string value in ``values``, or ``len(values)`` if not found.

    Include ``None`` in ``values`` to give nulls their own index.
    """
    is_integral = isinstance(df.schema[col_name].dataType, IntegralType)
    if len(values) > _MAX_LINEAR_SEARCH_SIZE:
        pos = _hash_lookup_position(column(col_name).cast("string"), values)
    elif is_integral and all(
        value is None or _PLAIN_DECIMAL.fullmatch(value) for value in values
    ):
        # Numeric comparison gives the same position and avoids casting every row to a string.
        pos = array_position(
            array_literal(values, "string").cast("array<bigint>"),
            column(col_name).cast("bigint"),
        )
    else:
        pos = array_position(
            array_literal(values, "string"), column(col_name).cast("string")
        )
    unknown_index = len(values)
    null_index = values.index(None) if None in values else unknown_index
    # array_position is 1-based and returns 0 for no match, which pmod maps to unknown_index.
    return coalesce(pmod(pos - 1, unknown_index + 1).cast("int"), lit(null_index))


def _hash_lookup_position(key: Column, values: Sequence[str | None]) -> Column:
    """Return the same result as ``array_position`` using a constant-time hash lookup."""
    buckets: list[dict[str, int]] = [{} for _ in range(len(values) // 4)]
    for pos, value in enumerate(values, start=1):
        if value is not None:
            buckets[crc32(value.encode()) % len(buckets)].setdefault(value, pos)
    bucket_id = (F.crc32(key) % len(buckets)).cast("int")
    slot = array_position(
        get(array_literal([list(b) for b in buckets], "array<string>"), bucket_id), key
    )
    return get(
        get(
            array_literal([[0, *b.values()] for b in buckets], "array<int>"), bucket_id
        ),
        slot.cast("int"),
    )
