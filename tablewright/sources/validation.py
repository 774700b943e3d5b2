"""Validation checks for malformed lines that would load with misaligned or lost values."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, size, when
from pyspark.sql.types import NumericType

from tablewright.sources.records import TextLayout


def header_matches(layout: TextLayout) -> Column:
    """Return a predicate that is true where ``line`` lists the layout's columns in order, ignoring ASCII case."""
    return col("line").rlike(
        rf"(?i)^{re.escape(layout.separator.join(layout.schema.names))}\z"
    )


def field_count_error(layout: TextLayout) -> Column:
    """Return ``"short"`` or ``"long"`` where ``fields`` has too few or too many entries, otherwise null."""
    n_fields = size("fields")
    n_columns = len(layout.schema)
    return when(n_fields < n_columns, "short").when(n_fields > n_columns, "long")


def numeric_parse_error(layout: TextLayout) -> Column:
    """Return ``"bad_number"`` where any non-empty numeric field fails to parse, otherwise null."""
    error_conditions = [
        f"({layout.text_sql(field.name)} <> '' AND {layout.value_sql(field.name)} IS NULL)"
        for field in layout.schema
        if isinstance(field.dataType, NumericType)
    ]
    return when(expr(" OR ".join(error_conditions) or "false"), "bad_number")
