"""DuckDB reference queries for testing the Spark corpus jobs that can be expressed in SQL."""


def _decode_unreserved(expr: str) -> str:
    return rf"""url_decode(regexp_replace(replace(replace({expr}, '%', '%25'), '+', '%2B'),
        '%25(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)', '%\1', 'gi'))"""


def _ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


PAGE_VERDICTS_SQL = rf"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS MATERIALIZED (
    SELECT row_number() OVER () AS page_row, page_id,
           {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
decoded AS (
    SELECT page_row, {_ascii_lower(_decode_unreserved("string_split(host, '@')[-1]"))} AS host,
           regexp_replace('/' || {_decode_unreserved("path")}, '/\.\.?$', '\0/') AS path
    FROM addresses
),
forms AS (
    SELECT page_row, true AS as_written, host, path FROM addresses
    UNION ALL
    SELECT page_row, false, regexp_replace(host, '\.?(:[0-9]*)?$', ''),
           list_reduce(
               string_split(regexp_replace(path, '/(\.?/)+', '/', 'g'), '/'),
               lambda reached, segment: if(
                   segment = '..', regexp_replace(reached, '/[^/]*$', ''), reached || '/' || segment
               ))
    FROM decoded
),
winners AS (
    SELECT page_row, as_written, rule_host || rule_path AS rule, verdict
    FROM forms
    JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (
        PARTITION BY page_row ORDER BY as_written DESC, length(rule) DESC) = 1
)
SELECT page_id, host, path, CASE WHEN as_written THEN rule END AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN winners USING (page_row)
"""
