"""DuckDB reference SQL for the flower queries, run against views named after the tables."""

from tablewright.plans.flowers.measurements import FLOWER_FILE_LAYOUT, MEASUREMENTS
from tablewright.plans.sql import finite, records_sql

FLOWER_RECORDS = records_sql("flower_csv_lines", FLOWER_FILE_LAYOUT)

FEATURIZED_FLOWERS = f"""
SELECT [{", ".join(MEASUREMENTS)}]::DOUBLE[] AS features, class,
       (dense_rank() OVER (ORDER BY class_rows DESC, class) - 1)::INT AS frequency_label,
       (dense_rank() OVER (ORDER BY class) - 1)::INT AS alphabetical_label
FROM (
    SELECT *, count(*) OVER (PARTITION BY class) AS class_rows
    FROM flowers WHERE class IS NOT NULL AND {finite(MEASUREMENTS)}
)
"""

_PETAL_RULE = """
judged AS (
    SELECT class AS actual,
           CASE WHEN petal_length < 3 THEN 'dune_white' WHEN petal_length < 4.75 THEN 'marsh_blue'
                ELSE 'hill_gold' END AS predicted
    FROM flowers WHERE class IS NOT NULL AND isfinite(petal_length)
),
classes AS (SELECT actual AS class FROM judged UNION SELECT predicted FROM judged)"""

PETAL_RULE_CONFUSION_MATRIX = f"""
WITH {_PETAL_RULE}
SELECT actual_class, predicted_class,
       (SELECT count(*) FROM judged WHERE actual = actual_class AND predicted = predicted_class) AS n_rows
FROM (SELECT class AS actual_class, unnest((SELECT list(class) FROM classes)) AS predicted_class FROM classes)
"""

PETAL_RULE_CLASS_REPORT = f"""
WITH {_PETAL_RULE},
scores AS (
    SELECT class,
           coalesce((SELECT avg((actual = class)::INT) FROM judged WHERE predicted = class), 0) AS p,
           coalesce((SELECT avg((predicted = class)::INT) FROM judged WHERE actual = class), 0) AS r,
           (SELECT count(*) FROM judged WHERE actual = class) AS n
    FROM classes
),
report AS (SELECT *, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f FROM scores),
summaries AS (
    SELECT 'macro' AS row_kind, avg(p) AS p, avg(r) AS r, avg(f) AS f FROM report
    UNION ALL SELECT 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n) FROM report
    UNION ALL SELECT 'accuracy', hits, hits, hits FROM (SELECT avg((actual = predicted)::INT) AS hits FROM judged)
)
SELECT 'class' AS row_kind, class, p AS precision_score, r AS recall_score, f AS f1_score, n AS support FROM report
UNION ALL
SELECT row_kind, NULL, coalesce(p, 0), coalesce(r, 0), coalesce(f, 0), (SELECT count(*) FROM judged) FROM summaries
"""
