"""DuckDB common table expressions (CTEs) for parsing registry files and key files.

The ``sql`` modules are reference implementations of the jobs and are not designed to scale. Tests
run these queries on views named after the input tables and compare the results with job output.
"""

# Split the `text` column into unquoted cells, or return null if its quoting is invalid.
CELLS = """
CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN [
    CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
] END
"""

# `headers` has one row per non-empty CSV file, and `records` has one row per data line.
REGISTRY_RECORDS = f"""
csv_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM registry_lines
    WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '%/%' AND line_text <> ''
),
split_lines AS (
    SELECT file_name, line_no, is_header, {CELLS} AS cells
    FROM (
        SELECT *, if(is_header AND unicode(line_text) = 65279, line_text[2:], line_text) AS text
        FROM csv_lines
    )
),
headers AS (SELECT file_name, cells AS header FROM split_lines WHERE is_header),
fitted_lines AS (
    SELECT file_name, line_no, header, if(len(cells) <= len(header), cells, NULL) AS cells
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header
),
records AS (
    SELECT *,
           CASE WHEN cells IS NULL THEN 'malformed'
                WHEN bool_or(cells IS NULL) OVER (PARTITION BY file_name) THEN 'skipped'
                ELSE 'read' END AS verdict,
           len([cell FOR cell IN cells IF cell <> '']) AS n_filled,
           nullif(cells[list_position(header, 'EIN')], '') AS ein,
           nullif(cells[list_position(header, 'NAME')], '') AS name,
           nullif(cells[list_position(header, 'STREET')], '') AS street,
           nullif(cells[list_position(header, 'CITY')], '') AS city,
           nullif(cells[list_position(header, 'STATE')], '') AS state,
           nullif(cells[list_position(header, 'ZIP')], '') AS zip,
           nullif(cells[list_position(header, 'ASSET_AMT')], '') AS asset_amt,
           nullif(cells[list_position(header, 'INCOME_AMT')], '') AS income_amt
    FROM fitted_lines
)
"""

# `listed` has the line number and key of each key file line that contains a key.
LISTED_KEYS = f"""
listed AS (
    SELECT * FROM (
        SELECT line_no, array_to_string({CELLS}, ', ') AS ein
        FROM (SELECT line_no, line_text AS text FROM key_lines)
    )
    WHERE ein NOT IN ('', 'EIN')
)
"""

# `entries` deduplicates the registry by key, keeping the most recently loaded row.
REGISTRY_ENTRIES = """
entries AS (
    SELECT * FROM registry_master
    WHERE ein IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY row_id DESC) = 1
)
"""
