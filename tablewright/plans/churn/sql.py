"""DuckDB SQL equivalents of the churn queries, run against views named after the source tables."""

from tablewright.plans.churn.extracts import EXTRACT_FILE_LAYOUT, SUBSCRIBER_SCHEMA
from tablewright.plans.sql import (
    QUOTED_FIELDS,
    FLOAT_PATTERN,
    INTEGER_PATTERN,
    union_for_each,
    records_sql,
    rank_sum_auc,
)

_RETAINED_COLUMNS = [
    name for name in SUBSCRIBER_SCHEMA.names if name not in ("year", "month")
]
_STRING_COLUMNS = [
    name
    for name in _RETAINED_COLUMNS
    if SUBSCRIBER_SCHEMA[name].dataType.simpleString() == "string"
]
_NUMERIC_COLUMNS = [
    name
    for name in _RETAINED_COLUMNS
    if name not in (*_STRING_COLUMNS, "subscriber_id", "churn")
]

EXTRACT_RECORDS = records_sql("subscriber_csv_lines", EXTRACT_FILE_LAYOUT)

EXTRACT_SCHEMA = f"""
WITH lines AS (SELECT *, {QUOTED_FIELDS} AS fields FROM subscriber_csv_lines),
header AS (
    SELECT generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS column_name
    FROM (SELECT arg_min(fields, file_name) AS fields FROM lines WHERE line_no = 1)
),
body AS (SELECT fields FROM lines WHERE line_no <> 1 AND trim(line, ' ') <> ''),
cells AS (SELECT generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS field FROM body)
SELECT column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN NOT bool_and(regexp_full_match(field, '{FLOAT_PATTERN}')) THEN 'string'
            WHEN NOT bool_and(regexp_full_match(field, '{INTEGER_PATTERN}')) THEN 'double'
            WHEN count(try_cast(field AS INT)) = count(field) THEN 'int'
            WHEN count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
            ELSE 'double' END AS data_type,
       count(field) AS n_values,
       (SELECT count(*) FROM body) - count(field) AS n_missing
FROM header LEFT JOIN cells USING (column_no)
GROUP BY column_no, column_name
"""

_IMPUTED_COLUMNS = ", ".join(
    (
        name
        if name in _STRING_COLUMNS
        else f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name} ELSE 0 END AS {name}"
    )
    for name in _RETAINED_COLUMNS
)

CLEANED_SUBSCRIBERS = (
    f"SELECT {_IMPUTED_COLUMNS} FROM (SELECT DISTINCT * FROM subscribers)"
)

_COLUMN_COUNTS = union_for_each(
    _RETAINED_COLUMNS,
    """SELECT '{name}' AS column_name, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct
    FROM (SELECT if(typeof({name}) = 'DOUBLE' AND isnan(try_cast({name} AS DOUBLE)), NULL, {name}) AS v FROM kept)""",
)

COLUMN_PROFILE = f"""
WITH kept AS (SELECT DISTINCT * FROM subscribers)
SELECT column_name,
       CASE WHEN column_name = 'subscriber_id' THEN 'id'
            WHEN column_name = 'churn' THEN 'label'
            WHEN column_name IN {tuple(_STRING_COLUMNS)} THEN 'categorical'
            ELSE 'numeric' END AS column_role,
       n_missing, n_distinct, column_role = 'categorical' AND n_distinct > 50 AS too_many_categories
FROM ({_COLUMN_COUNTS})
"""

CHURN_RATE_BY_CATEGORY = f"""
WITH cleaned AS ({CLEANED_SUBSCRIBERS})
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (churn = 1) AS n_churned, avg(churn) AS churn_rate
FROM ({union_for_each(_STRING_COLUMNS, "SELECT '{name}' AS column_name, {name} AS category, churn FROM cleaned")})
WHERE churn IN (0, 1)
GROUP BY ALL
"""

FEATURE_AUC = union_for_each(
    _NUMERIC_COLUMNS,
    "SELECT '{name}' AS column_name, * FROM ("
    + rank_sum_auc(
        "SELECT churn AS label, {name} AS score FROM subscribers WHERE churn IN (0, 1) AND NOT isnan(score)"
    )
    + ")",
)

COMPLAINT_RULE_METRICS = """
SELECT count(*) FILTER (churn = 1 AND prediction = 1) AS true_positive,
       count(*) FILTER (churn = 1 AND prediction = 0) AS false_negative,
       count(*) FILTER (churn = 0 AND prediction = 1) AS false_positive,
       count(*) FILTER (churn = 0 AND prediction = 0) AS true_negative,
       avg((churn = prediction)::INT) AS accuracy,
       (avg(prediction) FILTER (churn = 1) + avg(1 - prediction) FILTER (churn = 0)) / 2 AS auc
FROM (SELECT churn, coalesce(complaints >= 2, false)::INT AS prediction FROM subscribers WHERE churn IN (0, 1))
"""

_ALPHABETICAL_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, '0')) - 1)::INT AS {name}"
    for name in _STRING_COLUMNS
)

ALPHABETICALLY_CODED_SUBSCRIBERS = (
    f"SELECT * REPLACE ({_ALPHABETICAL_CODES}) FROM ({CLEANED_SUBSCRIBERS})"
)

FEATURIZED_SUBSCRIBERS = f"""
WITH counted AS (
    SELECT *, {", ".join(f"count({name}) OVER (PARTITION BY {name}) AS {name}_rows" for name in _STRING_COLUMNS)}
    FROM ({CLEANED_SUBSCRIBERS})
)
SELECT subscriber_id,
       [{", ".join(_NUMERIC_COLUMNS)},
        {", ".join(f"dense_rank() OVER (ORDER BY {name}_rows DESC, {name}) - 1" for name in _STRING_COLUMNS)}
       ]::DOUBLE[] AS features,
       churn
FROM counted
"""

_PROPORTION_DIFF = "abs(n_old / nullif((SELECT count(*) FROM old), 0) - n_new / nullif((SELECT count(*) FROM new), 0))"

_NUMERIC_DRIFT = f"""
SELECT '{{name}}' AS feature, 'numeric' AS kind, max({_PROPORTION_DIFF}) AS distance,
       (SELECT count(*) FROM new, (SELECT min({{name}}) AS low, max({{name}}) AS high FROM old)
        WHERE low IS NULL OR {{name}} NOT BETWEEN low AND high) AS n_unseen
FROM (SELECT sum(1 - is_new) OVER up_to AS n_old, sum(is_new) OVER up_to AS n_new
      FROM pooled WINDOW up_to AS (ORDER BY {{name}}))"""

_NOMINAL_DRIFT = f"""
SELECT '{{name}}', 'nominal', sum({_PROPORTION_DIFF}) / 2,
       coalesce(sum(n_new) FILTER (n_old = 0), 0)::BIGINT
FROM (SELECT sum(1 - is_new) AS n_old, sum(is_new) AS n_new FROM pooled GROUP BY {{name}})"""

EXTRACT_DRIFT = f"""
WITH old AS MATERIALIZED ({CLEANED_SUBSCRIBERS}),
new AS MATERIALIZED (SELECT {_IMPUTED_COLUMNS} FROM (SELECT DISTINCT * FROM ({EXTRACT_RECORDS}))),
pooled AS (SELECT *, 0 AS is_new FROM old UNION ALL SELECT *, 1 FROM new)
{union_for_each(_NUMERIC_COLUMNS, _NUMERIC_DRIFT)} UNION ALL {union_for_each(_STRING_COLUMNS, _NOMINAL_DRIFT)}
"""
