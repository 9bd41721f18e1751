"""DuckDB SQL reference query for the only result in ``gistmill.queries.models`` with a closed-form solution."""

from gistmill.queries.words_sql import EXPORT_TOKEN_PAGES

SUMMARY_LENGTH_MODEL = f"""
WITH lengths AS (SELECT id, summary_tokens, body_tokens FROM ({EXPORT_TOKEN_PAGES})),
     logs AS (SELECT *, ln(nullif(summary_tokens, 0)) AS y, ln(nullif(body_tokens, 0)) AS x FROM lengths)
SELECT id, summary_tokens, body_tokens,
       CASE WHEN (SELECT count(DISTINCT x) FROM logs WHERE y IS NOT NULL) > 1
            THEN exp(regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x) END AS expected_tokens
FROM logs
"""
