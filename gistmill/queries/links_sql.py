"""Independent DuckDB SQL reference queries for ``gistmill.queries.links``."""

from gistmill.queries.pages_sql import (
    PAGE_FIELDS,
    PLAIN_LINKS,
    WHITESPACE_CHARS,
    classify_records_sql,
)


def _normalize_title(title: str) -> str:
    trimmed = f"trim(regexp_replace({title}, '[_{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"
    return f"nullif(upper(regexp_extract({trimmed}, '^[a-z]')) || regexp_replace({trimmed}, '^[a-z]', ''), '')"


INTERNAL_LINKS = f"SELECT record_id, unnest({PLAIN_LINKS}) AS link FROM dump_pages"

_LINK = r"\[\[([^\[\]|]*)(\|[^\[\]]*)?\]\]"

LINK_TARGETS = f"""
WITH links AS (SELECT record_id, unnest(regexp_extract_all(wikitext, '{_LINK}')) AS link FROM ({PAGE_FIELDS})),
     named AS (SELECT *, split_part(regexp_extract(link, '{_LINK}', 1), '#', 1) AS name FROM links)
SELECT record_id, {_normalize_title("name")} AS target, count(*) AS mentions,
       count(*) FILTER (contains(link, '|')) AS piped_mentions
FROM named WHERE NOT regexp_matches(target, '^(File|Image|Category):') GROUP BY record_id, target
"""

_RECORD_ID_BY_TITLE = f"(SELECT {_normalize_title('title')} AS name, max(record_id) AS bearer FROM ({PAGE_FIELDS}) GROUP BY name)"

REDIRECT_RESOLUTION = f"""
WITH RECURSIVE
    steps AS MATERIALIZED (
        SELECT record_id, bearer FROM ({PAGE_FIELDS}) LEFT JOIN {_RECORD_ID_BY_TITLE} ON name = {_normalize_title("redirect_title")}
        WHERE redirect_title IS NOT NULL),
    ends AS (
        SELECT record_id, bearer AS final_record_id, 1 AS hops FROM steps
        WHERE bearer IS NULL OR bearer NOT IN (SELECT record_id FROM steps)
        UNION ALL
        SELECT steps.record_id, final_record_id, hops + 1 FROM ends JOIN steps ON bearer = ends.record_id)
SELECT record_id,
       CASE WHEN hops IS NULL THEN 'loop' WHEN final_record_id IS NULL THEN 'missing' ELSE 'resolved' END AS outcome,
       final_record_id, CASE WHEN final_record_id IS NOT NULL THEN hops END AS hops
FROM steps LEFT JOIN ends USING (record_id)
"""

DUMP_LINK_GRAPH = f"""
WITH kept AS MATERIALIZED (SELECT record_id, id FROM {classify_records_sql("dump_pages")} WHERE verdict = 'article')
SELECT origin.id AS source_id, goal.id AS target_id, bool_or(redirect.record_id IS NULL) AS direct
FROM ({LINK_TARGETS}) JOIN kept origin USING (record_id)
JOIN {_RECORD_ID_BY_TITLE} ON name = target
LEFT JOIN ({REDIRECT_RESOLUTION}) redirect ON redirect.record_id = bearer
JOIN kept goal ON goal.record_id = CASE WHEN redirect.record_id IS NULL THEN bearer ELSE final_record_id END
WHERE origin.id <> goal.id GROUP BY ALL
"""

_NAMED_LINKS = f"""(
    SELECT DISTINCT id AS source_id, {_normalize_title("link")} AS target
    FROM (SELECT id, unnest(internal_links) AS link FROM articles) WHERE target IS NOT NULL
)"""
_ARTICLE_ID_BY_TITLE = f"(SELECT {_normalize_title('title')} AS target, min(id) AS target_id FROM articles GROUP BY target)"

LINK_EDGES = f"""
SELECT DISTINCT source_id, target_id FROM {_NAMED_LINKS} JOIN {_ARTICLE_ID_BY_TITLE} USING (target) WHERE source_id <> target_id
"""

MISSING_LINK_TARGETS = f"""
SELECT target, count(*) AS linking_articles, min(source_id) AS first_source_id
FROM {_NAMED_LINKS} ANTI JOIN {_ARTICLE_ID_BY_TITLE} USING (target) GROUP BY target
"""

LINK_DEGREES = f"""
WITH edges AS MATERIALIZED ({LINK_EDGES}),
     mutual AS (FROM edges INTERSECT SELECT target_id, source_id FROM edges)
SELECT id, (SELECT count(*) FROM edges WHERE source_id = id) AS out_links,
       (SELECT count(*) FROM edges WHERE target_id = id) AS in_links,
       (SELECT count(*) FROM mutual WHERE source_id = id) AS mutual_links
FROM articles
"""

RELATED_ARTICLES = f"""
WITH edges AS MATERIALIZED ({LINK_EDGES}),
     pairs AS (
         SELECT one.target_id AS id, other.target_id AS related_id, count(*) AS shared_sources
         FROM edges one JOIN edges other USING (source_id) WHERE id <> related_id GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY shared_sources DESC, related_id))::INT AS related_rank,
       related_id, shared_sources
FROM pairs WHERE shared_sources >= 2 QUALIFY related_rank <= 5
"""

LINK_PAGERANK = f"""
WITH RECURSIVE
    edges AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY source_id) AS out_links FROM ({LINK_EDGES})),
    scores AS (
        SELECT 0 AS iteration, id, 1 / count(*) OVER () AS score FROM articles
        UNION ALL
        SELECT iteration + 1, id,
               (0.15 + 0.85 * sum(CASE WHEN id IN (SELECT source_id FROM edges) THEN 0 ELSE score END) OVER ())
               / count(*) OVER () + 0.85 * coalesce(inflow, 0)
        FROM scores LEFT JOIN (
            SELECT target_id, sum(score / out_links) AS inflow FROM scores JOIN edges ON id = source_id GROUP BY ALL
        ) ON id = target_id
        WHERE iteration < 20)
SELECT id, score FROM scores WHERE iteration = 20
"""

LINK_COMPONENTS = f"""
WITH RECURSIVE
    edges AS MATERIALIZED (SELECT unnest([source_id, target_id]) AS one, unnest([target_id, source_id]) AS other
                           FROM ({LINK_EDGES})),
    reached AS (
        SELECT id, id AS origin FROM articles
        UNION SELECT other, origin FROM reached JOIN edges ON one = id WHERE origin < other),
    labelled AS (SELECT id, min(origin) AS component_id FROM reached GROUP BY id)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labelled
"""

LINK_HOPS = f"""
WITH RECURSIVE
    edges AS MATERIALIZED ({LINK_EDGES}),
    hub AS MATERIALIZED (
        SELECT id FROM articles LEFT JOIN edges ON id = target_id
        GROUP BY id ORDER BY count(source_id) DESC, id LIMIT 1),
    routes(id, hops, next_id) USING KEY (id) AS (
        SELECT id, 0, NULL::BIGINT FROM hub
        UNION ALL
        SELECT source_id, min(hops) + 1, min(target_id) FROM routes JOIN edges ON id = target_id
        WHERE source_id NOT IN (SELECT id FROM recurring.routes) GROUP BY source_id)
SELECT id, (SELECT id FROM hub) AS hub_id, hops, next_id FROM articles LEFT JOIN routes USING (id)
"""
