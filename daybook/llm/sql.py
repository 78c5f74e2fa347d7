"""DuckDB queries for the corpus results that can be expressed in SQL."""

from daybook.llm.recipe import URL_RULES

URL_VERDICTS = f"""
WITH rules(action, rule_host, rule_path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(action, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule_host || rule_path) DESC) = 1
"""
