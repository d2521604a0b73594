"""DuckDB reference queries that the tests use to verify the key list jobs."""

from almoner.sources.sql import LISTED_KEYS

KEY_LIST_SCAN = f"WITH {LISTED_KEYS} SELECT line_no, ein FROM listed"

STORED_KEYS = "SELECT DISTINCT ein FROM charities WHERE ein <> ''"

PENDING_KEYS = f"""
WITH {LISTED_KEYS}
SELECT line_no, ein, 'https://ratings.example.org/ein/' || ein AS url
FROM listed ANTI JOIN charities USING (ein)
"""

JOIN_LATEST_CAPTURES = f"""
WITH {LISTED_KEYS}
SELECT ein, seq IS NOT NULL AS has_page, seq, status, strlen(html) AS n_bytes
FROM (SELECT DISTINCT ein FROM listed)
LEFT JOIN (SELECT * FROM page_captures WHERE status < 400 AND html <> '')
       ON url = 'https://ratings.example.org/ein/' || ein
QUALIFY row_number() OVER (PARTITION BY ein ORDER BY seq DESC) = 1
"""
