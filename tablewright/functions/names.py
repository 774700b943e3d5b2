"""Helpers for quoting column names and selecting columns by type."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, hyphens and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quoted(name))


def columns_of_type(
    df: DataFrame, *types: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns matching any of ``types``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]
