"""Independent DuckDB SQL reference implementations of the queries in ``gistmill.queries.texts``."""

from gistmill.queries.pages_sql import WHITESPACE_CHARS

_TOKEN = r"[+-]?\d[\p{L}\p{N}]*(?:[.,]\d+)*(?:e\d+)?[lf]?|[+-]?\.\d+|\p{L}[\p{L}\p{N}]*"
_NUMBER = r"[+-]?(\d+(e\d+)?l?|(\d+(\.\d*)?|\.\d+)(e\d+)?f?)"

_DICTIONARY = "(SELECT form AS token, min(lower(lemma)) AS listed_lemma FROM lemma_forms GROUP BY form)"

_OUTCOME = rf"""CASE
    WHEN regexp_full_match(lemma, '{_NUMBER}') THEN 'number'
    WHEN lemma IN (SELECT word FROM stop_words) THEN 'stop_word'
    WHEN length(lemma) < 3 THEN 'short'
    WHEN regexp_matches(lemma, '\PL|[^\x00-\x{{FFFF}}]') THEN 'not_letters'
    ELSE 'word' END"""

# DuckDB has no NFD normalization. strip_accents covers all but Hangul syllables, which are decomposed arithmetically.
_JAMO = """CASE WHEN unicode(letter) BETWEEN 44032 AND 55203 THEN
    chr(4352 + (unicode(letter) - 44032) // 588) || chr(4449 + (unicode(letter) - 44032) % 588 // 28)
    || CASE WHEN (unicode(letter) - 44032) % 28 > 0 THEN chr(4519 + (unicode(letter) - 44032) % 28) ELSE '' END
    ELSE letter END"""


def _normalized(column: str) -> str:
    trimmed = rf"regexp_replace(coalesce({column}, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    letters = f"list_transform(string_split(strip_accents(lower({trimmed})), ''), lambda letter: {_JAMO})"
    text = rf"regexp_replace(array_to_string({letters}, ''), '[\p{{M}}\p{{Lm}}\p{{Sk}}]', '', 'g')"
    for old, new in (
        ("''s", ""),
        ("ß", "ss"),
        ("ø", "o"),
        ("₣", "f"),
        ("₳", "a"),
        ("㎝", "cm"),
        ("‒", "-"),
    ):
        text = f"replace({text}, '{old}', '{new}')"
    return text


def _tokens(column: str) -> str:
    return f"regexp_extract_all({_normalized(column)}, '{_TOKEN}')"


def _classify_tokens(relation: str) -> str:
    """Build SQL that explodes ``text`` into one row per ``token``, with its ``place``, ``lemma`` and ``outcome``."""
    return f"""(
        SELECT *, {_OUTCOME} AS outcome FROM (
            SELECT *, coalesce(listed_lemma, token) AS lemma
            FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
                  FROM (SELECT * EXCLUDE (text), {_tokens("text")} AS tokens FROM {relation}))
            LEFT JOIN {_DICTIONARY} USING (token))
    )"""


def _extract_words(relation: str) -> str:
    return f"""(
        SELECT *, CASE outcome WHEN 'word' THEN lemma ELSE '<NUMBER>' END AS word
        FROM {_classify_tokens(relation)} WHERE outcome IN ('word', 'number')
    )"""


def _unpivot_text_fields(articles: str) -> str:
    return f"(SELECT id, unnest(['summary', 'body']) AS field, unnest([summary, body]) AS text FROM {articles})"


def preprocess_sql(articles: str) -> str:
    """Build SQL that converts ``articles`` to token pages. The input may contain duplicate ids."""
    return f"""(
        WITH numbered AS MATERIALIZED (
                 SELECT id AS page_id, title, summary, body, row_number() OVER () AS id FROM {articles}),
             lists AS (
                 SELECT id, list(word ORDER BY place) FILTER (field = 'summary') AS summary,
                        list(word ORDER BY place) FILTER (field = 'body') AS body
                 FROM {_extract_words(_unpivot_text_fields("numbered"))} GROUP BY id)
        SELECT page_id AS id, title, coalesce(lists.summary, []) AS summary, coalesce(lists.body, []) AS body
        FROM numbered LEFT JOIN lists USING (id)
    )"""


def lemmatize_sql(articles: str) -> str:
    """Build SQL that converts ``articles`` to token pages and joins their tokens with spaces."""
    return f"""(
        SELECT id, title, coalesce(array_to_string(summary, ' '), '') AS summary,
               coalesce(array_to_string(body, ' '), '') AS body
        FROM {preprocess_sql(articles)}
    )"""


def vocabulary_sql(articles: str) -> str:
    """Build SQL that counts the occurrences of each word in ``articles``."""
    return f"(SELECT word, count(*) AS count FROM {_extract_words(_unpivot_text_fields(articles))} GROUP BY word)"


def describe_sql(relation: str) -> str:
    """Build SQL that computes the count, mean, stddev, min and max of every column in ``relation``."""
    statistics = {
        "count": "count",
        "mean": "avg",
        "stddev": "stddev_samp",
        "min": "min",
        "max": "max",
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS statistic, {aggregate}(COLUMNS(*))::DOUBLE FROM {relation}"
        for name, aggregate in statistics.items()
    )


def _count_sentences(column: str) -> str:
    return f"""(CASE WHEN coalesce({column}, '') = '' THEN 1 WHEN rtrim({column}, '.') = '' THEN 0
                     ELSE len(string_split(rtrim({column}, '.'), '.')) END)::INT"""


NEWLINE_REPLACEMENT = """
SELECT id, title, replace(coalesce(summary, ''), chr(10), '$NL$') AS summary,
       replace(coalesce(body, ''), chr(10), '$NL$') AS body
FROM articles
"""

NORMALIZE_TEXT = f"SELECT id, {_normalized('summary')} AS summary, {_normalized('body')} AS body FROM articles"

TOKENIZE_TEXT = f"SELECT id, {_tokens('summary')} AS summary_tokens, {_tokens('body')} AS body_tokens FROM articles"

PREPROCESS_ARTICLES = f"SELECT * FROM {preprocess_sql('articles')}"

CORPUS_LEMMA_TABLE = f"""
WITH counted AS (
    SELECT token, listed_lemma, count(*) AS occurrences,
           CASE WHEN NOT regexp_full_match(token, '[a-z]+') THEN NULL
                WHEN length(token) >= 5 AND token LIKE '%ies' THEN token[:-4] || 'y'
                WHEN regexp_matches(token, '(sses|shes|ches|xes|zes)$') THEN token[:-3]
                WHEN length(token) >= 4 AND regexp_matches(token, '[^sui]s$') THEN token[:-2] END AS singular
    FROM {_classify_tokens(_unpivot_text_fields("articles"))} GROUP BY token, listed_lemma
)
SELECT token, coalesce(listed_lemma, singular, token) AS lemma,
       CASE WHEN listed_lemma IS NOT NULL THEN 'dictionary' WHEN singular IS NOT NULL THEN 'suffix'
            ELSE 'unchanged' END AS lemma_source,
       occurrences
FROM counted
"""

TOKEN_FILTER_REPORT = f"""
SELECT field, outcome, count(*) AS token_count, count(DISTINCT lemma) AS distinct_lemmas
FROM {_classify_tokens(_unpivot_text_fields("articles"))} GROUP BY field, outcome
"""

DOCUMENT_VOCABULARY = f"""
SELECT lang, word, count(*) AS count, count(DISTINCT doc_id) AS document_count
FROM {_extract_words("(SELECT doc_id, lang, text FROM documents)")} GROUP BY lang, word
"""

VALIDATE_ARTICLES = rf"""
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN title = '' THEN 'empty_title' END,
        CASE WHEN regexp_matches(lower(title), 'disambiguation|^(wikipedia|template|file|draft|help):')
             THEN 'meta_title' END,
        CASE WHEN title <> '' AND bearers > 1 THEN 'repeated_title' END,
        CASE WHEN coalesce(summary, '') = '' THEN 'empty_summary' END,
        CASE WHEN body IS NULL THEN 'null_body' END,
        CASE WHEN body <> '' AND len(list_filter(string_split(body, chr(10)), lambda line: starts_with(line, 'File:')
                  OR NOT regexp_matches(line, '[a-zA-Z]') OR NOT regexp_matches(line, '[.|:*]'))) > 0
             THEN 'bad_body_line' END,
        CASE WHEN internal_links IS NULL OR len(internal_links) > len(list_distinct(
                  list_filter(internal_links, lambda link: regexp_full_match(link, '[\w{WHITESPACE_CHARS}]+'))))
             THEN 'bad_links' END
    ]) AS rule_name
    FROM (SELECT *, count(*) OVER (PARTITION BY title) AS bearers FROM articles)
) WHERE rule_name IS NOT NULL
"""

ARTICLE_LENGTHS = f"""
SELECT id, length(coalesce(summary, ''))::INT AS summary_length, {_count_sentences("summary")} AS summary_sentences,
       length(coalesce(body, ''))::INT AS body_length, {_count_sentences("body")} AS body_sentences
FROM articles
"""

ARTICLE_LENGTH_SUMMARY = describe_sql(
    f"(SELECT * EXCLUDE (id) FROM ({ARTICLE_LENGTHS}))"
)

COMPRESSION_PROFILE = f"""
SELECT CASE WHEN body_length = 0 THEN 0 ELSE pow(2, floor(log2(body_length)))::BIGINT END AS band_start,
       count(*) AS article_count, avg(summary_length) AS mean_summary_length,
       median(summary_length) AS median_summary_length,
       sum(summary_length) / nullif(sum(body_length), 0) AS compression,
       count(*) FILTER (summary_length > body_length) AS longer_summaries
FROM ({ARTICLE_LENGTHS}) GROUP BY band_start
"""
