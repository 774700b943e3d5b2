"""DuckDB SQL equivalents of the ad queries, run against views named after the source tables."""

from tablewright.plans.ads.impressions import IMPRESSION_FILE_LAYOUT, IMPRESSION_SCHEMA
from tablewright.plans.sql import (
    union_for_each,
    records_sql,
    rank_sum_auc,
    records_with_metadata_sql,
)

_COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in IMPRESSION_SCHEMA
} | {"hr": "int"}
_PROFILED_COLUMNS = [name for name in _COLUMN_TYPES if name != "id"]
_HOUR_OF_DAY_EXPR = "try_cast(substr(hour::VARCHAR, 7, 2) AS INT)"
_RECORDS = records_with_metadata_sql("ad_csv_lines", IMPRESSION_FILE_LAYOUT)

_FEATURE_CTES = f"""
impressions AS MATERIALIZED (SELECT *, {_HOUR_OF_DAY_EXPR} AS hr, row_number() OVER () AS row_no FROM ad_impressions),
cells AS ({union_for_each(
    _PROFILED_COLUMNS, "SELECT row_no, click, '{name}' AS column_name, {name}::VARCHAR AS category FROM impressions"
)}),
profile AS (
    SELECT column_name, data_type, place, count(DISTINCT category) AS n_distinct
    FROM (VALUES {", ".join(f"('{name}', '{_COLUMN_TYPES[name]}', {position})" for position, name in enumerate(_PROFILED_COLUMNS))})
        AS described(column_name, data_type, place)
    LEFT JOIN cells USING (column_name)
    GROUP BY ALL
),
features AS (
    SELECT column_name, data_type, n_distinct,
           (row_number() OVER (ORDER BY data_type DESC, n_distinct, place) - 1)::INT AS feature_no
    FROM profile WHERE n_distinct <= 70 AND column_name <> 'click'
),
codes AS (
    SELECT column_name, category, count(*) AS n_rows, sum(click)::BIGINT AS click_sum,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS code
    FROM cells WHERE category IS NOT NULL GROUP BY column_name, category
)"""

DELIVERED_RECORDS = records_sql("ad_csv_lines", IMPRESSION_FILE_LAYOUT)

_BAD_NUMBER_PREDICATE = " OR ".join(
    f"(fields[{position}] <> '' AND {name} IS NULL)"
    for position, name in enumerate(IMPRESSION_SCHEMA.names, start=1)
    if _COLUMN_TYPES[name] != "string"
)

DELIVERY_VALIDATION = f"""
WITH kinds AS (
    SELECT file_name, line, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN fields IS NULL THEN 'blank'
        WHEN len(fields) < 24 THEN 'short'
        WHEN len(fields) > 24 THEN 'long'
        WHEN {_BAD_NUMBER_PREDICATE} THEN 'bad_number'
        WHEN click IN (0, 1) THEN 'good'
        ELSE 'bad_label' END AS kind
    FROM ad_csv_lines LEFT JOIN ({_RECORDS}) USING (file_name, line_no)
)
SELECT file_name,
       bool_or(kind = 'header' AND strlen(line) = length(line) AND lower(line) = '{",".join(IMPRESSION_SCHEMA.names)}')
           AS header_ok,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'short') AS n_short,
       count(*) FILTER (kind = 'long') AS n_long,
       count(*) FILTER (kind = 'bad_number') AS n_bad_number,
       count(*) FILTER (kind = 'bad_label') AS n_bad_label,
       count(*) FILTER (kind = 'good') AS n_good
FROM kinds GROUP BY file_name
"""

DAILY_PARTITION_COUNTS = """
SELECT CASE WHEN hour > 0 AND length(hour::VARCHAR) = 8 THEN hour // 100 END AS day_code,
       count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(*) FILTER (click = 1) AS n_clicks
FROM ad_impressions GROUP BY day_code
"""

MERGED_LOG = f"""
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no, fields) FROM ({_RECORDS})
    WHERE id IS NOT NULL AND len(fields) = 24
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM ad_impressions WHERE NOT EXISTS (SELECT 1 FROM winners WHERE winners.id = ad_impressions.id)
"""

DISTINCT_IMPRESSIONS = "SELECT DISTINCT * FROM ad_impressions"

PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY hour, id, click, banner_pos, site_id))::INT AS row_no,
       id, hour, {_HOUR_OF_DAY_EXPR} AS hr, click, banner_pos, site_id
FROM ad_impressions QUALIFY row_no <= 20
"""

CTR_BY_BANNER = """
SELECT banner_pos, count(*) AS n_rows, sum(click)::BIGINT AS click_sum, click_sum / nullif(count(banner_pos), 0) AS ctr
FROM ad_impressions GROUP BY banner_pos
"""

CTR_BY_HOUR = f"""
SELECT {_HOUR_OF_DAY_EXPR} AS hr, count(*) AS n_rows, sum(click)::BIGINT AS click_sum, click_sum / nullif(count(hour), 0) AS ctr
FROM ad_impressions GROUP BY hr
"""

CTR_BY_TIME_AND_BANNER = """
SELECT hour, banner_pos, count(*) AS n_rows, sum(click)::BIGINT AS click_sum,
       CASE WHEN banner_pos IS NOT NULL THEN click_sum / n_rows END AS ctr
FROM ad_impressions GROUP BY hour, banner_pos
"""

CTR_BY_FEATURE = f"""
WITH {_FEATURE_CTES}
SELECT column_name, category, n_rows, click_sum, click_sum / n_rows AS ctr FROM codes JOIN features USING (column_name)
"""

IMPRESSIONS_WITH_SITE_CTR = """
SELECT id, site_id, click, count(*) OVER site AS site_rows, sum(click) OVER site / count(*) OVER site AS site_ctr
FROM ad_impressions WHERE site_id IS NOT NULL WINDOW site AS (PARTITION BY site_id)
"""

DISTINCT_COUNTS = (
    f"WITH {_FEATURE_CTES} SELECT column_name, data_type, n_distinct FROM profile"
)

FEATURE_AUC = (
    "WITH labelled AS (SELECT * FROM ad_impressions WHERE click IN (0, 1)) "
    + union_for_each(
        [name for name in IMPRESSION_SCHEMA.names if name not in ("id", "click")],
        "SELECT '{name}' AS column_name, (SELECT count(*) FROM (SELECT DISTINCT {name} FROM labelled)) AS n_groups, auc"
        f" FROM ({rank_sum_auc('SELECT click AS label, avg(click) OVER (PARTITION BY {name}) AS score FROM labelled')})",
    )
)

SITE_BASELINE_METRICS = f"""
WITH past AS (SELECT site_id, click FROM ad_impressions WHERE click IN (0, 1)),
scored AS (
    SELECT click AS label, coalesce(rate, (SELECT sum(click) / count(*) FROM past), 0) AS score
    FROM ({_RECORDS})
    LEFT JOIN (SELECT site_id, sum(click) / count(*) AS rate FROM past GROUP BY site_id) USING (site_id)
    WHERE click IN (0, 1)
)
SELECT *, (SELECT avg((label = (score > 0.5)::INT)::INT) FROM scored) AS accuracy FROM ({rank_sum_auc("FROM scored")})
"""

CATEGORICAL_FEATURES = f"WITH {_FEATURE_CTES} SELECT * FROM features"

CATEGORY_DICTIONARY = f"""
WITH {_FEATURE_CTES} SELECT column_name, category, n_rows, code FROM codes JOIN features USING (column_name)
"""

DEVICE_DICTIONARY = """
SELECT device_ip, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, device_ip) - 1 AS code
FROM ad_impressions WHERE device_ip IS NOT NULL GROUP BY device_ip
"""

FEATURIZED_IMPRESSIONS = f"""
WITH {_FEATURE_CTES},
vectors AS (
    SELECT row_no, list(coalesce(code, n_distinct)::DOUBLE ORDER BY feature_no) AS vector
    FROM cells JOIN features USING (column_name) LEFT JOIN codes USING (column_name, category)
    GROUP BY row_no
)
SELECT id, vector AS features, code AS label
FROM impressions JOIN vectors USING (row_no)
LEFT JOIN codes ON column_name = 'click' AND category = click::VARCHAR
"""

UNSEEN_CATEGORIES = f"""
WITH {_FEATURE_CTES},
delivered AS (SELECT *, {_HOUR_OF_DAY_EXPR} AS hr FROM ({_RECORDS}))
SELECT column_name, category, count(*) AS n_records
FROM ({union_for_each(_PROFILED_COLUMNS, "SELECT '{name}' AS column_name, {name}::VARCHAR AS category FROM delivered")})
SEMI JOIN features USING (column_name)
ANTI JOIN codes USING (column_name, category)
WHERE category IS NOT NULL
GROUP BY ALL
"""

EXPLORATION_REPORTS = f"""
WITH ad_impressions AS MATERIALIZED ({DELIVERED_RECORDS})
SELECT 'banner_pos' AS report, banner_pos::VARCHAR AS item, n_rows AS n, ctr, NULL::BOOLEAN AS is_feature
FROM ({CTR_BY_BANNER})
UNION ALL SELECT 'hr', hr::VARCHAR, n_rows, ctr, NULL FROM ({CTR_BY_HOUR})
UNION ALL SELECT 'distinct', column_name, n_distinct, NULL, n_distinct <= 70 AND column_name <> 'click'
FROM ({DISTINCT_COUNTS})
"""
