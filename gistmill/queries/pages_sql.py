"""Independent DuckDB SQL reference queries for ``gistmill.queries.pages``."""

# Listed explicitly because RE2's built-in whitespace class excludes the vertical tab.
WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def _extract_first(pattern: str) -> str:
    return f"regexp_extract_all(page_xml, '(?s){pattern}', 1)[1]"


def _extract_integer(tag: str) -> str:
    return f"try_cast(regexp_extract({_extract_first(f'<{tag}>(.*?)</{tag}>')}, '^[+-]?[0-9]+$') AS BIGINT)"


def _decode_entities(text: str) -> str:
    brackets_decoded = f"replace(replace({text}, '&lt;', '<'), '&gt;', '>')"
    return f"""replace(replace(replace({brackets_decoded}, '&quot;', '"'), '&apos;', ''''), '&amp;', '&')"""


def _apply_replacements(text: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in rules:
        text = f"regexp_replace({text}, '(?s){pattern}', '{replacement}', 'g')"
    return text


def _strip_markup(relation: str, column: str) -> str:
    """Build a subquery over ``relation`` that strips wiki markup from ``column``."""
    media_rule = (r"\[\[(File|Image|Category):[^\[\]]*\]\]", "")
    template = r"\{\{[^{}]*\}\}|\{\|[^{}]*\|\}"
    before_templates = _apply_replacements(
        f"coalesce({column}, '')",
        ("&lt;", "<"),
        ("&gt;", ">"),
        ("&quot;", '"'),
        ("&amp;", "&"),
        ("<!--.*?-->", ""),
        ("<ref[^>]*/>", ""),
        ("<ref[^>]*>.*?</ref>", ""),
        (
            rf"\n==+[{WHITESPACE_CHARS}]*(See also|References|External links|Further reading|Notes)[{WHITESPACE_CHARS}]*==.*",
            "",
        ),
    )
    after_templates = _apply_replacements(
        column,
        media_rule,
        (r"\[\[(?:[^\[\]|]*\|)?([^\[\]|]*)\]\]", r"\1"),
        media_rule,
        (rf"\[https?://[^{WHITESPACE_CHARS}\]]+[{WHITESPACE_CHARS}]+([^\]]*)\]", r"\1"),
        (r"\[https?://[^\]]*\]", ""),
        (r"(?m)^==[^\n]*==[ \t]*$", ""),
        ("''{2,}", ""),
        ("<[^>]+>", ""),
        (r"^[\x00-\x20]+|[\x00-\x20]+$", ""),
    )
    return f"""(
        WITH RECURSIVE passes AS (
            SELECT * REPLACE ({before_templates} AS {column}) FROM {relation}
            UNION ALL
            SELECT * REPLACE ({_apply_replacements(column, (template, ""))} AS {column})
            FROM passes WHERE regexp_matches({column}, '{template}')
        )
        SELECT * REPLACE ({after_templates} AS {column}) FROM passes WHERE NOT regexp_matches({column}, '{template}')
    )"""


_WIKITEXT = _extract_first(
    rf"<text(?:[{WHITESPACE_CHARS}](?:[^>]*[^>/])?)?>(.*?)</text>"
)
_TITLE = _decode_entities(_extract_first("<title>(.*?)</title>"))
_REDIRECT_TITLE = _decode_entities(_extract_first('<redirect title="([^"]*)"'))
_TIMESTAMP = _extract_first("<timestamp>(.*?)</timestamp>")
_REVISED_AT = f"""try_strptime(
    regexp_extract({_TIMESTAMP}, '^[0-9]{{4}}(-[0-9][0-9]){{2}}T[0-9][0-9](:[0-9][0-9]){{2}}Z$'),
    '%Y-%m-%dT%H:%M:%SZ')"""
_LINE_KIND = """CASE
    WHEN line = '' THEN 'empty'
    WHEN starts_with(line, 'File:') THEN 'file'
    WHEN NOT regexp_matches(line, '[.|:*]') THEN 'unpunctuated'
    WHEN NOT regexp_matches(line, '[a-zA-Z]') THEN 'letterless'
    ELSE 'kept' END"""
_PROSE = f"""coalesce(array_to_string(
    list_filter(string_split(body_text, chr(10)), lambda line: {_LINE_KIND} = 'kept'), chr(10)), '')"""

PLAIN_LINKS = rf"list_sort(list_distinct(regexp_extract_all(page_xml, '\[\[([\w{WHITESPACE_CHARS}]+)\]\]', 1)))"


def _split(records: str) -> str:
    return f"""(
        SELECT *, CASE WHEN cut > 0 THEN left(wikitext, cut - 1) END AS lead_text,
                  CASE WHEN cut > 0 THEN substr(wikitext, cut) END AS body_text
        FROM (SELECT *, {_WIKITEXT} AS wikitext, coalesce(strpos(wikitext, chr(10) || '=='), 0) AS cut FROM {records})
    )"""


def classify_records_sql(records: str) -> str:
    """Build a subquery that adds the five article columns and a ``verdict`` classification to ``records``."""
    return f"""(
        SELECT *, {_extract_integer("id")} AS id, {_TITLE} AS title, lead_text AS summary, {_PROSE} AS body,
               {PLAIN_LINKS} AS internal_links,
               CASE WHEN page_xml IS NULL THEN 'null_record'
                    WHEN cut = 0 THEN 'no_heading'
                    WHEN id IS NULL THEN 'bad_id'
                    WHEN coalesce(title, '') = '' THEN 'empty_title'
                    WHEN contains(lower(title), 'disambiguation') THEN 'disambiguation'
                    WHEN regexp_matches(lower(title), '^(wikipedia|template|file|draft|help):') THEN 'meta_title'
                    WHEN lead_text = '' THEN 'empty_summary'
                    ELSE 'article' END AS verdict
        FROM {_strip_markup(_strip_markup(_split(records), "lead_text"), "body_text")}
    )"""


EXTRACT_ARTICLES = f"""
SELECT id, title, summary, body, internal_links FROM {classify_records_sql("dump_pages")} WHERE verdict = 'article'
"""

PAGE_FIELDS = f"""
SELECT record_id, {_extract_integer("id")} AS id, {_extract_integer("ns")} AS namespace_id, {_TITLE} AS title,
       {_REDIRECT_TITLE} AS redirect_title, {_REVISED_AT} AS revised_at, {_decode_entities(_WIKITEXT)} AS wikitext
FROM dump_pages
"""

CLEAN_MARKUP = f"""
SELECT * FROM {_strip_markup(f"(SELECT record_id, {_WIKITEXT} AS plain_text FROM dump_pages)", "plain_text")}
"""

LEAD_BODY_SPLIT = (
    f"SELECT record_id, lead_text, body_text FROM {_split('dump_pages')} WHERE cut > 0"
)

BODY_LINE_FILTER = f"""
WITH bodies AS (
    SELECT record_id, {_PROSE} AS body,
           CASE WHEN body_text = '' THEN []
                ELSE list_transform(string_split(body_text, chr(10)), lambda line: {_LINE_KIND}) END AS kinds
    FROM {_strip_markup(f"({LEAD_BODY_SPLIT})", "body_text")}
)
SELECT record_id, body,
       len(list_filter(kinds, lambda kind: kind = 'kept'))::INT AS kept_lines,
       len(list_filter(kinds, lambda kind: kind = 'empty'))::INT AS empty_lines,
       len(list_filter(kinds, lambda kind: kind = 'file'))::INT AS file_lines,
       len(list_filter(kinds, lambda kind: kind = 'unpunctuated'))::INT AS unpunctuated_lines,
       len(list_filter(kinds, lambda kind: kind = 'letterless'))::INT AS letterless_lines
FROM bodies
"""

PAGE_TRIAGE = f"SELECT record_id, verdict FROM {classify_records_sql('dump_pages')}"

DUMP_FILE_REPORT = f"""
SELECT dump_file, count(*) AS record_count, coalesce(sum(length(page_xml)), 0)::BIGINT AS raw_chars,
       count(*) FILTER (verdict = 'article') AS article_count,
       count(DISTINCT id) FILTER (verdict = 'article') AS distinct_ids,
       coalesce(sum(length(summary)) FILTER (verdict = 'article'), 0)::BIGINT AS summary_chars,
       coalesce(sum(length(body)) FILTER (verdict = 'article'), 0)::BIGINT AS body_chars
FROM {classify_records_sql("dump_pages")}
GROUP BY ROLLUP (dump_file)
"""

_MARKERS = "['{{', '}}', '{|', '|}', '[[', ']]', '<ref', '<!--', '&nbsp;']"

MARKUP_RESIDUE = f"""
WITH texts AS (SELECT id, unnest(['summary', 'body']) AS field, unnest([summary, body]) AS text
               FROM ({EXTRACT_ARTICLES})),
     wanted AS (SELECT field, unnest({_MARKERS}) AS marker FROM (VALUES ('summary'), ('body')) fields(field))
SELECT wanted.field, marker, count(id) AS article_count,
       coalesce(sum(len(string_split(text, marker)) - 1), 0)::BIGINT AS occurrences, min(id) AS smallest_id
FROM wanted LEFT JOIN texts ON texts.field = wanted.field AND contains(text, marker)
GROUP BY ALL
"""

SECTION_HEADING_COUNTS = rf"""
WITH pages AS (SELECT record_id, string_split({_WIKITEXT}, chr(10)) AS lines FROM dump_pages),
     lines AS (SELECT record_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM pages),
     headings AS (
         SELECT record_id, trim(line, '= ' || chr(9)) AS heading,
                row_number() OVER (PARTITION BY record_id ORDER BY line_no) AS place
         FROM lines WHERE regexp_full_match(line, '(?s)==.*==[ \t]*') AND heading <> ''
     )
SELECT heading, count(*) AS occurrences, count(DISTINCT record_id) AS record_count,
       count(*) FILTER (place = 1) AS first_count
FROM headings GROUP BY heading
"""

NEWEST_PAGE_RECORDS = f"""
SELECT id, first(record_id ORDER BY revised_at DESC NULLS LAST, record_id DESC) AS record_id,
       max(revised_at) AS revised_at, count(*) AS record_count, count(DISTINCT page_xml) AS version_count
FROM ({PAGE_FIELDS}) JOIN dump_pages USING (record_id)
WHERE id IS NOT NULL GROUP BY id
"""
