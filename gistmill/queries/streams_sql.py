"""Independent DuckDB SQL reference queries for the final results of ``gistmill.queries.streams``."""

from gistmill.queries.edits_sql import JUDGED_EDITS, LAST_EDITS
from gistmill.queries.pages_sql import classify_records_sql
from gistmill.queries.texts_sql import ARTICLE_LENGTHS, lemmatize_sql
from gistmill.queries.words_sql import WORDS

ARTICLES_BY_RECORD = f"""
SELECT record_id, id, title, summary, body, internal_links FROM {classify_records_sql("dump_pages")} WHERE verdict = 'article'
"""

LEMMATIZED_ARTICLES = f"SELECT * FROM {lemmatize_sql('articles')}"

WORD_AND_PAGE_COUNTS = f"SELECT word, count(*) AS count, count(DISTINCT id) AS page_count FROM {WORDS} GROUP BY word"

LENGTH_REPORT = f"""
SELECT measure_name, count(*) AS article_count, avg(measured) AS mean_value, stddev_samp(measured) AS stddev_value,
       min(measured) AS min_value, max(measured) AS max_value
FROM (UNPIVOT ({ARTICLE_LENGTHS}) ON COLUMNS(* EXCLUDE (id)) INTO NAME measure_name VALUE measured)
GROUP BY measure_name
"""

CURRENT_ARTICLES = f"""
SELECT id, edit_id, edited_at, title, summary, body, internal_links FROM {LAST_EDITS} WHERE is_article
"""

DAILY_EDIT_REPORT = f"""
SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, count(*) AS edit_count,
       count(*) FILTER (is_deleted) AS deleted_count, count(*) FILTER (is_article) AS article_count,
       count(*) FILTER (NOT is_deleted AND NOT is_article) AS rejected_count,
       count(*) FILTER (epoch_us(received_at) - epoch_us(edited_at) > 3600000000) AS late_count
FROM {JUDGED_EDITS} GROUP BY edit_day
"""
