"""Strict numeric parsing, finiteness checks and safe division.

Helpers ending in ``_sql`` take and return SQL strings. They are intended for wide tables, where one parsed
expression per column is much faster to plan than a tree of ``Column`` calls.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from tablewright.functions.names import quoted

# Valid numeric formats in raw input. A plain cast would also accept " 7", "NaN" and "1.5f".
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
REAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strict_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that parses ``expr`` as ``data_type``. Empty, malformed or out-of-range strings become null."""
    if isinstance(data_type, StringType):
        return f"nullif({expr}, '')"
    cast_sql = f"try_cast({expr} AS {data_type.simpleString()})"
    if not isinstance(data_type, NumericType):
        return cast_sql
    is_integral = isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )
    return f"CASE WHEN {expr} RLIKE r'{INTEGER_PATTERN if is_integral else REAL_PATTERN}' THEN {cast_sql} END"


def all_finite(col_names: Iterable[str]) -> Column:
    """Return true where none of the given columns is null, NaN or infinite. The result is never null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    checks = [
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, col_names)
    ]
    return F.expr(" AND ".join(checks) or "true")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts or doubles, returning null where the denominator is zero."""
    return try_divide(numerator, denominator)


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Like :func:`safe_divide`, but return zero instead of null."""
    return coalesce(safe_divide(numerator, denominator), lit(0.0))
