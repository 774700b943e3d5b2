"""DuckDB SQL equivalent of the contamination query, run against views named after the tables."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

CONTAMINATION_REPORT_SQL = f"""
WITH items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS words
    FROM items WHERE n > 0
),
texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS stretch
    FROM texts, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS place
          FROM stretches JOIN windows ON stretch = words)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
