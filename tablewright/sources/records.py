"""Parse delimited text into typed records.

Every non-blank, non-header line produces one record. Fields map to columns by position and are not
trimmed. Extra fields are ignored, and missing, empty or unparseable fields become null without dropping
the record. The record count therefore never depends on which columns a query selects.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StringType, StructType

from tablewright.functions.names import quoted
from tablewright.functions.numbers import strict_cast_sql
from tablewright.sources.lines import is_parquet, read_body_lines, stream_body_lines
from tablewright.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class TextLayout:
    """Schema and parsing options for a delimited text format.

    With ``quoting``, a double-quoted field may contain the separator and doubled quotes, but no line breaks.
    """

    schema: StructType
    separator: str = ","
    header: bool = False
    quoting: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1:
            raise ValueError(
                f"The separator must be one character, not {self.separator!r}."
            )

    def split(self, line: Column) -> Column:
        """Split a line into an array of strings, preserving empty fields, including trailing ones."""
        separator = re.escape(self.separator)
        plain_fields = F.split(line, separator)
        if not self.quoting:
            return plain_fields
        # A field is treated as quoted only if its closing quote ends the field.
        # The capture group excludes the enclosing quotes.
        quoted_content = '(?:[^"]|"")*+'
        field_pattern = f'(?:"(?={quoted_content}"{separator}))?((?<="){quoted_content}|[^{separator}]*+)"?{separator}'
        unquoted_fields = regexp_extract_all(
            concat(line, lit(self.separator)), lit(field_pattern), 1
        )
        return when(line.contains('"'), unquoted_fields).otherwise(plain_fields)

    def text_sql(self, name: str) -> str:
        """Return SQL that extracts a column's raw text from the ``fields`` array added by :func:`with_fields`."""
        return f"get(fields, {self.schema.names.index(name)})"

    def value_sql(self, name: str) -> str:
        """Return SQL that parses a column's typed value from the ``fields`` array added by :func:`with_fields`."""
        text_expr = self.text_sql(name)
        data_type = self.schema[name].dataType
        if self.quoting and isinstance(data_type, StringType):
            text_expr = f"""replace({text_expr}, '""', '"')"""
        return strict_cast_sql(text_expr, data_type)

    def record_sql(self) -> list[str]:
        """Return the :meth:`value_sql` expression for every column, aliased to the column name."""
        return [
            f"{self.value_sql(name)} AS {quoted(name)}" for name in self.schema.names
        ]


def with_fields(lines_df: DataFrame, layout: TextLayout) -> DataFrame:
    """Add a ``fields`` array column by splitting ``line``."""
    # A one-row generator keeps later filters from being pushed below the split and repeating it per column.
    return lines_df.withColumn("fields", explode(array(layout.split(col("line")))))


def parse_records(
    lines_df: DataFrame, layout: TextLayout, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``line`` into typed columns, followed by the input columns listed in ``keep``."""
    return with_fields(lines_df, layout).selectExpr(
        *layout.record_sql(), *map(quoted, keep)
    )


def read_records(spark: SparkSession, location: str, layout: TextLayout) -> DataFrame:
    """Read records from text files, a line archive, or an already typed Parquet table."""
    if _is_typed_table(spark, location, layout):
        return read_table(spark, location, layout.schema)
    return parse_records(read_body_lines(spark, location, layout.header), layout)


def stream_records(
    spark: SparkSession,
    location: str,
    layout: TextLayout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records as files arrive in ``location``. This is the streaming version of :func:`read_records`."""
    if _is_typed_table(spark, location, layout):
        return stream_table(spark, location, layout.schema, files_per_batch)
    return parse_records(
        stream_body_lines(spark, location, layout.header, files_per_batch), layout
    )


def _is_typed_table(spark: SparkSession, location: str, layout: TextLayout) -> bool:
    if not is_parquet(location):
        return False
    table_columns = {name.lower() for name in spark.read.parquet(location).columns}
    if table_columns >= {"file_name", "line_no", "line"}:
        return False
    missing_columns = [
        name for name in layout.schema.names if name.lower() not in table_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{location} is no line archive and lacks the columns {', '.join(missing_columns)}."
        )
    return True
