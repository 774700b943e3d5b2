"""Fragments shared by the DuckDB statements that restate the queries' results, for the tests to compare with."""

from collections.abc import Iterable

from pyspark.sql.types import DataType

from tablewright.sources.records import TextLayout

INTEGER_PATTERN = "[+-]?[0-9]+"
FLOAT_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

QUOTED_FIELDS = """[
    regexp_replace(field, '^"(.*)"$', '\\1')
    FOR field IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)
]"""


def finite(names: Iterable[str]) -> str:
    return " AND ".join(f"coalesce(isfinite({name}::DOUBLE), false)" for name in names)


def union_for_each(names: Iterable[str], select: str) -> str:
    """The union of ``select`` with each name in place of ``{name}``."""
    return "\nUNION ALL ".join(select.replace("{name}", name) for name in names)


def records_with_metadata_sql(table: str, layout: TextLayout) -> str:
    """The typed records of a line archive, followed by their ``file_name``, ``line_no`` and ``fields``."""
    fields = (
        QUOTED_FIELDS if layout.quoting else f"string_split(line, '{layout.separator}')"
    )
    values = ", ".join(
        f'{_cast_field_sql(f"fields[{place}]", field.dataType)} AS "{field.name}"'
        for place, field in enumerate(layout.schema, start=1)
    )
    is_record = "trim(line, ' ') <> ''" + (" AND line_no <> 1" if layout.header else "")
    return f"SELECT {values}, * FROM (SELECT file_name, line_no, {fields} AS fields FROM {table} WHERE {is_record})"


def records_sql(table: str, layout: TextLayout) -> str:
    return f"SELECT * EXCLUDE (file_name, line_no, fields) FROM ({records_with_metadata_sql(table, layout)})"


def rank_sum_auc(scored: str) -> str:
    """``n_positive``, ``n_negative`` and ``auc`` of a relation with ``score`` and ``label``, by rank sums."""
    return f"""
    SELECT count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
        FROM ({scored})
    )"""


def _cast_field_sql(text: str, data_type: DataType) -> str:
    name = data_type.simpleString()
    if name == "string":
        return f"nullif({text}, '')"
    if name in ("float", "double"):
        value = f"coalesce(try_cast({text} AS {name}), if({text} LIKE '-%', '-inf', 'inf')::{name})"
        return (
            f"CASE WHEN regexp_full_match({text}, '{FLOAT_PATTERN}') THEN {value} END"
        )
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN try_cast({text} AS {name}) END"
