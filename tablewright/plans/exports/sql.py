"""DuckDB reference SQL for the export query, run against a view named after the table."""

from tablewright.plans.sql import union_for_each

_ATTRIBUTE_ENTRIES = union_for_each(
    ["nominal", "numeric"],
    "SELECT model_id, weights, '{name}' AS kind, unnest(json_extract(document, '$.{name}[*]')) AS entry FROM documents",
)

NAMED_WEIGHTS = f"""
WITH documents AS (SELECT *, CASE WHEN json_valid(attrs_json) THEN attrs_json END AS document FROM model_exports),
placed AS (
    SELECT *, try_cast(entry ->> 'idx' AS INT) AS idx FROM ({_ATTRIBUTE_ENTRIES})
    WHERE json_type(entry, '$.idx') IN ('BIGINT', 'UBIGINT')
),
named AS (
    SELECT model_id, idx, kind, entry ->> 'name' AS name, weights[idx + 1] AS weight
    FROM placed WHERE idx >= 0 AND idx < len(weights)
)
SELECT *, CASE WHEN isfinite(weight)
               THEN rank() OVER (PARTITION BY model_id, isfinite(weight) ORDER BY weight DESC) END::INT AS weight_rank
FROM named
"""
