"""DuckDB reference SQL for the engine queries, run against views named after the tables."""

from tablewright.plans.engines.logs import (
    CHANNELS,
    FEATURES,
    LABEL_FILE_LAYOUT,
    SENSOR_FILE_LAYOUT,
)
from tablewright.plans.sql import (
    finite,
    union_for_each,
    records_sql,
    records_with_metadata_sql,
)

FEED_RECORDS = records_sql("engine_feed_lines", SENSOR_FILE_LAYOUT)

ACCEPTED_READINGS = (
    f"SELECT * FROM ({FEED_RECORDS}) WHERE id IS NOT NULL AND {finite(FEATURES)}"
)

DISTINCT_READINGS = "SELECT DISTINCT * FROM engine_test"

NUMBERED_LABELS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS label_no, rul
FROM ({records_with_metadata_sql("engine_label_lines", LABEL_FILE_LAYOUT)})
"""

ENGINE_LIFETIMES = f"""
SELECT id, max(cycle) AS max_cycle, count(*) AS n_rows, count(DISTINCT cycle) AS n_cycles,
       CASE WHEN max_cycle >= 1 THEN max_cycle - count(DISTINCT cycle) FILTER (cycle >= 1) ELSE 0 END AS n_lost_cycles,
       count(DISTINCT cycle) FILTER (copies > 1) AS n_repeated_cycles,
       count(*) FILTER (NOT ({finite(FEATURES)})) AS n_unusable
FROM (SELECT *, count(*) OVER (PARTITION BY id, cycle) AS copies FROM engine_train WHERE id IS NOT NULL)
GROUP BY id
"""

SENSOR_PROFILE = union_for_each(
    CHANNELS,
    """SELECT '{name}' AS column_name, count(v) AS n_values, count(*) - count(v) AS n_missing,
           count(DISTINCT v) AS n_distinct, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
    FROM (SELECT CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS v FROM engine_train)""",
)

TRAINING_LABELS = """
SELECT id, cycle, s9, s11, s14, s15, max(cycle::BIGINT) OVER (PARTITION BY id) - cycle AS rul
FROM engine_train WHERE id IS NOT NULL
"""

SENSOR_RUL_CORRELATIONS = union_for_each(
    CHANNELS,
    """SELECT '{name}' AS column_name, count(*) AS n_values,
           CASE WHEN min(v) < max(v) AND min(rul) < max(rul) THEN corr(v, rul) END AS correlation
    FROM (SELECT id, {name}::DOUBLE AS v, max(cycle::BIGINT) OVER (PARTITION BY id) - cycle AS rul FROM engine_train)
    WHERE id IS NOT NULL AND rul IS NOT NULL AND isfinite(v)""",
)

FORMULA_FEATURES = f"""
SELECT id, cycle, [cycle::DOUBLE, s9, s11, s14, s15] AS features, rul::DOUBLE AS label
FROM ({TRAINING_LABELS}) WHERE {finite(FEATURES)}
"""

_LAST_CYCLE_FILTER = (
    "WHERE id IS NOT NULL QUALIFY cycle = max(cycle) OVER (PARTITION BY id)"
)

LAST_READINGS = (
    f"SELECT id, cycle, s9, s11, s14, s15 FROM engine_test {_LAST_CYCLE_FILTER}"
)

LAST_FEED_READINGS = (
    f"SELECT id, cycle, s9, s11, s14, s15 FROM ({FEED_RECORDS}) {_LAST_CYCLE_FILTER}"
)

_GROUND_TRUTH = f"""
SELECT id, rul
FROM (SELECT DISTINCT id, dense_rank() OVER (ORDER BY id) AS label_no FROM engine_test WHERE id IS NOT NULL)
JOIN ({NUMBERED_LABELS}) USING (label_no)
"""

HOLDOUT_LABELS = f"SELECT * FROM ({LAST_READINGS}) JOIN ({_GROUND_TRUTH}) USING (id)"

HOLDOUT_HISTORY_LABELS = f"""
SELECT id, cycle, truth.rul::BIGINT + max(cycle) OVER (PARTITION BY id) - cycle AS rul
FROM engine_test JOIN ({_GROUND_TRUTH}) AS truth USING (id)
"""

MEAN_LIFE_BASELINE = f"""
WITH fleet AS (
    SELECT avg(life) AS life FROM (SELECT max(cycle) AS life FROM engine_train WHERE id IS NOT NULL GROUP BY id)
)
SELECT (FROM fleet) AS mean_life, count(*) AS n_rows, sqrt(avg(pow(rul - ((FROM fleet) - cycle), 2))) AS rmse
FROM ({HOLDOUT_LABELS}) WHERE rul IS NOT NULL
"""
