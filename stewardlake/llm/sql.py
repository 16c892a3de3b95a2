"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, domain, beginning) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
)
SELECT page_id, host, path, domain || beginning AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, beginning)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || beginning) DESC) = 1
"""
