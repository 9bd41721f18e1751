"""DuckDB reference SQL for the corpus queries that have exact results."""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT line, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([md5_number(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS passage
    FROM texts
),
earliest AS (SELECT passage, min(doc_id) AS first_id FROM words GROUP BY passage),
judged AS (
    SELECT line, word, place,
           bool_or(coalesce(first_id < doc_id, false))
               OVER (PARTITION BY line ORDER BY place ROWS 49 PRECEDING) AS is_removed
    FROM words LEFT JOIN earliest USING (passage)
),
totals AS (
    SELECT line, count(*) FILTER (is_removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
    FROM judged GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (line)
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY content)
"""

URL_RULE_VERDICTS = r"""
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
urls AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(domain || prefix) DESC) = 1
"""
