"""Independent DuckDB SQL reference implementations of the non-approximate queries in ``gistmill.queries.words``."""

from gistmill.queries.texts_sql import describe_sql

_PAGES = """(
    SELECT id, title, list_filter(coalesce(summary, []), lambda word: word IS NOT NULL) AS summary,
           list_filter(coalesce(body, []), lambda word: word IS NOT NULL) AS body
    FROM token_pages
)"""

WORDS = f"""(
    SELECT id, field, unnest(words) AS word, unnest(words[2:]) AS next_word
    FROM (SELECT id, unnest(['summary', 'body']) AS field, unnest([summary, body]) AS words FROM {_PAGES})
)"""

EXPORT_TOKEN_PAGES = f"""
SELECT id, title, coalesce(array_to_string(summary, ' '), '') AS summary,
       coalesce(array_to_string(body, ' '), '') AS body,
       len(summary)::INT AS summary_tokens, len(body)::INT AS body_tokens
FROM {_PAGES}
"""

TOKEN_LENGTH_SUMMARY = describe_sql(
    f"(SELECT summary_tokens, body_tokens FROM ({EXPORT_TOKEN_PAGES}))"
)

VOCABULARY_COUNTS = f"SELECT word, count(*) AS count FROM {WORDS} GROUP BY word"

VOCABULARY_BY_FIELD = f"""
WITH per_page AS (
    SELECT id, word, count(*) FILTER (field = 'summary') AS in_summary, count(*) FILTER (field = 'body') AS in_body
    FROM {WORDS} GROUP BY id, word
)
SELECT word, sum(in_summary)::BIGINT AS summary_count, sum(in_body)::BIGINT AS body_count,
       count(*) FILTER (in_summary > 0) AS summary_pages, count(*) FILTER (in_body > 0) AS body_pages,
       count(*) FILTER (in_summary > 0 AND in_body > 0) AS both_pages
FROM per_page GROUP BY word
"""

VOCABULARY_RANK_COVERAGE = f"""
SELECT word, count, row_number() OVER by_count AS word_rank, sum(count) OVER by_count / sum(count) OVER () AS coverage
FROM ({VOCABULARY_COUNTS}) WINDOW by_count AS (ORDER BY count DESC, word)
"""

SUMMARY_BODY_OVERLAP = f"""
WITH grams AS (
         SELECT id, field, [word] AS gram FROM {WORDS}
         UNION ALL SELECT id, field, [word, next_word] FROM {WORDS} WHERE next_word IS NOT NULL),
     counted AS (
         SELECT id, len(gram) AS gram_size, count(*) FILTER (field = 'summary') AS in_summary,
                count(*) FILTER (field = 'body') AS in_body
         FROM grams GROUP BY id, gram)
SELECT id, gram_size::INT AS gram_size, coalesce(sum(in_summary), 0)::BIGINT AS summary_grams,
       coalesce(sum(least(in_summary, in_body)), 0)::BIGINT AS matched_grams,
       coalesce(sum(in_summary) FILTER (in_body = 0), 0)::BIGINT AS novel_grams,
       matched_grams / nullif(summary_grams, 0) AS overlap
FROM (SELECT id, unnest([1, 2]) AS gram_size FROM token_pages) LEFT JOIN counted USING (id, gram_size)
GROUP BY id, gram_size
"""

PAGE_KEYWORDS = f"""
WITH terms AS (SELECT id, word, count(*) AS term_count FROM {WORDS} GROUP BY id, word),
     scored AS (
         SELECT *, term_count * ln(((SELECT count(*) FROM token_pages) + 1) / (count(*) OVER holders + 1)) AS score
         FROM terms WINDOW holders AS (PARTITION BY word))
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, word))::INT AS keyword_rank,
       word, term_count, score
FROM scored QUALIFY keyword_rank <= 10
"""

WORD_COLLOCATIONS = f"""
WITH pairs AS (
    SELECT word AS first_word, next_word AS second_word, count(*) AS pair_count
    FROM {WORDS} WHERE next_word IS NOT NULL GROUP BY ALL
)
SELECT *, pair_count * sum(pair_count) OVER ()
          / (sum(pair_count) OVER (PARTITION BY first_word) * sum(pair_count) OVER (PARTITION BY second_word)) AS lift
FROM pairs QUALIFY pair_count >= 5
"""
