"""DuckDB reference queries that the tests use to check each stream's final output."""

from almoner.sources.sql import REGISTRY_RECORDS

QUEUED_KEYS = f"""
WITH {REGISTRY_RECORDS}
SELECT DISTINCT ein, 'https://ratings.example.org/ein/' || ein AS url
FROM records ANTI JOIN charities USING (ein)
WHERE verdict = 'read' AND state IN ('MI', 'GA') AND ein <> 'EIN'
"""

UPSERTED_PROFILES = """
WITH events AS (
    SELECT *, false AS is_removal FROM charities
    UNION ALL BY NAME
    SELECT *, false AS is_removal FROM charity_writes
    UNION ALL BY NAME
    SELECT *, true AS is_removal FROM charity_removals
)
SELECT ein, name, rating, categories, website, address, phone, mission, review, nonprofit_status,
       seq AS source_seq
FROM events
WHERE ein IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ein ORDER BY seq DESC NULLS LAST, is_removal DESC) = 1
    AND NOT is_removal
"""

HOURLY_RESULTS = """
SELECT date_trunc('hour', fetched_at) AS hour_start,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 429 THEN 'throttled'
            WHEN status = 404 THEN 'not_found'
            WHEN status >= 500 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error'
            WHEN status >= 300 THEN 'redirect'
            WHEN coalesce(html, '') = '' THEN 'empty'
            ELSE 'ok' END AS result,
       count(DISTINCT seq) AS n_captures
FROM page_captures
GROUP BY ALL
"""

FETCH_BURSTS = """
WITH fetches AS (SELECT DISTINCT seq, url, fetched_at, status FROM page_captures),
gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at, seq)
                           + INTERVAL 30 MINUTE AS is_apart
    FROM fetches
),
numbered AS (
    SELECT *, sum(if(is_apart, 1, 0)) OVER (PARTITION BY url ORDER BY fetched_at, seq) AS burst
    FROM gaps
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_captures,
       count(*) FILTER (status IS NULL OR status >= 400) AS n_failed
FROM numbered
GROUP BY url, burst
HAVING count(*) > 1
"""
