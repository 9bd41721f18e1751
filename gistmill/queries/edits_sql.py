"""Independent DuckDB SQL reference queries for ``gistmill.queries.edits``."""

from gistmill.queries.pages_sql import classify_records_sql
from gistmill.queries.texts_sql import vocabulary_sql

JUDGED_EDITS = f"""(
    SELECT page_id AS id, edit_id, edited_at, received_at, is_deleted, title, summary, body, internal_links,
           NOT is_deleted AND verdict = 'article' AS is_article
    FROM {classify_records_sql("(SELECT DISTINCT * FROM page_edits)")}
)"""

LAST_EDITS = f"""(
    SELECT * FROM {JUDGED_EDITS} QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC, edit_id DESC) = 1
)"""

UPSERT_ARTICLES = f"""
SELECT id, title, summary, body, internal_links FROM articles WHERE id NOT IN (SELECT page_id FROM page_edits)
UNION ALL
SELECT id, title, summary, body, internal_links FROM {LAST_EDITS} WHERE is_article
"""

ARTICLE_CHANGES = f"""
WITH compared AS (
    SELECT edited.id AS page_id, is_article, kept.id IS NOT NULL AS was_article, is_article AND was_article AS in_both,
           CASE WHEN in_both THEN edited.title <> coalesce(kept.title, '') END AS title_changed,
           CASE WHEN in_both THEN edited.summary <> coalesce(kept.summary, '') END AS summary_changed,
           CASE WHEN in_both THEN edited.body <> coalesce(kept.body, '') END AS body_changed,
           CASE WHEN in_both THEN edited.internal_links <> list_sort(list_distinct(coalesce(kept.internal_links, [])))
                END AS links_changed
    FROM {LAST_EDITS} edited LEFT JOIN articles kept ON kept.id = edited.id
)
SELECT page_id,
       CASE WHEN title_changed OR summary_changed OR body_changed OR links_changed THEN 'changed'
            WHEN in_both THEN 'unchanged' WHEN is_article THEN 'added' WHEN was_article THEN 'removed'
            ELSE 'ignored' END AS change_kind,
       title_changed, summary_changed, body_changed, links_changed
FROM compared
"""

VOCABULARY_REFRESH = f"""
SELECT word, coalesce(earlier.count, 0) AS old_count, coalesce(later.count, 0) AS new_count
FROM {vocabulary_sql("articles")} earlier FULL JOIN {vocabulary_sql(f"({UPSERT_ARTICLES})")} later USING (word)
"""

SUMMARY_HISTORY = f"""
WITH states AS (
         SELECT id AS page_id, edit_id, edited_at, CASE WHEN is_article THEN summary END AS summary
         FROM {JUDGED_EDITS}),
     marked AS (
         SELECT *, lead(edited_at) OVER page AS next_edited_at,
                row_number() OVER page - row_number() OVER same_summary AS run
         FROM states
         WINDOW page AS (PARTITION BY page_id ORDER BY edited_at, edit_id),
                same_summary AS (PARTITION BY page_id, summary ORDER BY edited_at, edit_id))
SELECT page_id, first(edit_id ORDER BY edited_at, edit_id) AS first_edit_id, summary, min(edited_at) AS valid_from,
       last(next_edited_at ORDER BY edited_at, edit_id) AS valid_to, count(*) AS edit_count
FROM marked WHERE summary IS NOT NULL GROUP BY page_id, summary, run
"""
