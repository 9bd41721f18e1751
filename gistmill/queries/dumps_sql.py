"""Independent DuckDB SQL reference queries for ``gistmill.queries.dumps``."""

from gistmill.queries.pages_sql import classify_records_sql
from gistmill.queries.texts_sql import lemmatize_sql, vocabulary_sql

DUMP_SCAN = """
WITH files AS (SELECT string_agg(block_text, '' ORDER BY block_no) AS text FROM dump_blocks GROUP BY file_name),
     pieces AS (SELECT unnest(string_split(text, '<page>')[2:]) AS piece FROM files)
SELECT '<page>' || split_part(piece, '</page>', 1) || '</page>' AS page_xml FROM pieces WHERE contains(piece, '</page>')
"""

REGULAR_DATASET = f"""
SELECT id, title, summary, body, internal_links FROM {classify_records_sql(f"({DUMP_SCAN})")} WHERE verdict = 'article'
"""

SUMMARIES_ONLY_DATASET = rf"""
SELECT * REPLACE (replace(summary, chr(10), '\n') AS summary, '' AS body) FROM ({REGULAR_DATASET})
"""

LEMMATIZED_DATASET = f"SELECT * FROM {lemmatize_sql(f'({REGULAR_DATASET})')}"

DUMP_VOCABULARY = f"SELECT * FROM {vocabulary_sql(f'({REGULAR_DATASET})')}"

FULL_DUMP_RUN = f"""
WITH regular AS MATERIALIZED (
    SELECT * REPLACE (replace(summary, chr(10), ' ') AS summary, replace(body, chr(10), ' ') AS body)
    FROM ({REGULAR_DATASET})
)
SELECT 'regular' AS output_name, * FROM regular
UNION ALL BY NAME SELECT 'lemmatized' AS output_name, * FROM {lemmatize_sql("regular")}
UNION ALL BY NAME SELECT 'vocabulary' AS output_name, * FROM {vocabulary_sql("regular")}
"""
