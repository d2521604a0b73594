"""DuckDB reference queries that the tests use to verify batch job output."""

from almoner.sources.sql import LISTED_KEYS, REGISTRY_ENTRIES, REGISTRY_RECORDS

PROFILE = "ein, name, rating, categories, website, address, phone, mission, review, nonprofit_status"

# Registry

REGISTRY_SCAN = f"""
WITH {REGISTRY_RECORDS} SELECT file_name, line_no, verdict, ein, name, state FROM records
"""

REGISTRY_FILE_AUDIT = f"""
WITH {REGISTRY_RECORDS},
counts AS (
    SELECT file_name, count(*) AS n_rows, count(*) FILTER (verdict = 'malformed') AS n_malformed
    FROM records GROUP BY file_name
)
SELECT files.file_name,
       CASE WHEN files.file_name NOT LIKE '%.csv' OR files.file_name LIKE '%/%' THEN 'ignored'
            WHEN headers.file_name IS NULL THEN 'empty'
            WHEN header IS NULL OR n_malformed > 0 THEN 'unreadable'
            ELSE 'read' END AS status,
       coalesce(n_rows, 0) AS n_rows,
       coalesce(n_malformed, 0) AS n_malformed,
       CAST(len(header) AS INTEGER) AS n_columns,
       list_contains(header, 'EIN') AS has_ein,
       list_contains(header, 'STATE') AS has_state
FROM (SELECT DISTINCT file_name FROM registry_lines) AS files
LEFT JOIN headers ON headers.file_name = files.file_name
LEFT JOIN counts ON counts.file_name = files.file_name
"""

REGISTRY_COMBINE = f"""
WITH {REGISTRY_RECORDS}
SELECT ein, name, street, city, state, zip,
       nullif(cells[list_position(header, 'GROUP')], '') AS group_no,
       nullif(cells[list_position(header, 'SUBSECTION')], '') AS subsection,
       nullif(cells[list_position(header, 'RULING')], '') AS ruling,
       nullif(cells[list_position(header, 'TAX_PERIOD')], '') AS tax_period,
       asset_amt, income_amt,
       nullif(cells[list_position(header, 'NTEE_CD')], '') AS ntee_cd,
       nullif(cells[list_position(header, 'SORT_NAME')], '') AS sort_name,
       nullif(cells[list_position(header, 'NOTES')], '') AS notes,
       nullif(cells[list_position(header, 'TAX_ID')], '') AS tax_id
FROM records
WHERE verdict = 'read'
"""

REGISTRY_EXTRACT_KEYS = f"""
WITH {REGISTRY_RECORDS}
SELECT ein FROM records WHERE verdict = 'read' AND list_contains(header, 'EIN')
"""

REGISTRY_STATE_KEYS = f"{REGISTRY_EXTRACT_KEYS} AND state IN ('MI', 'GA')"

FILTER_LIST_KEYS = f"""
WITH {REGISTRY_RECORDS}
SELECT list_name, ein, count(DISTINCT (file_name, line_no)) AS n_rows
FROM records JOIN filter_lists ON cells[list_position(header, filter_column)] = filter_value
WHERE verdict = 'read' AND ein IS NOT NULL AND filter_column <> '' AND filter_value <> ''
GROUP BY list_name, ein
"""

REGISTRY_VALIDATED_LOAD = f"""
WITH {REGISTRY_RECORDS},
checked AS (
    SELECT *, CASE WHEN verdict = 'malformed' THEN 'malformed'
                   WHEN NOT regexp_full_match(coalesce(ein, ''), '[0-9]{{9}}') THEN 'bad_key'
                   WHEN NOT regexp_full_match(asset_amt, '-?[0-9]{{1,18}}')
                     OR NOT regexp_full_match(income_amt, '-?[0-9]{{1,18}}') THEN 'bad_amount'
              END AS fault
    FROM records
),
decided AS (
    SELECT *, coalesce(fault, if(row_number() OVER rivals = 1, 'loaded', 'duplicate')) AS outcome
    FROM checked
    WINDOW rivals AS (PARTITION BY ein, fault ORDER BY n_filled DESC, file_name, line_no)
)
SELECT file_name, line_no, ein, outcome,
       CAST(if(outcome = 'loaded', asset_amt, NULL) AS BIGINT) AS asset_amt,
       CAST(if(outcome = 'loaded', income_amt, NULL) AS BIGINT) AS income_amt
FROM decided
"""

_UPDATED_FIELD_TEMPLATE = """
    CASE WHEN cells[list_position(header, '{header}')] IS NULL THEN entry.{fact}
         WHEN upper(trim(CAST({new} AS VARCHAR))) = upper(trim(CAST(entry.{fact} AS VARCHAR)))
         THEN entry.{fact} ELSE {new} END AS {fact}"""
_RELEASE_FIELDS = [
    ("name", "NAME", "line.name"),
    ("street", "STREET", "line.street"),
    ("city", "CITY", "line.city"),
    ("state", "STATE", "upper(trim(line.state))"),
    ("zip", "ZIP", "line.zip"),
    ("group_no", "GROUP", "nullif(cells[list_position(header, 'GROUP')], '')"),
    (
        "subsection",
        "SUBSECTION",
        "nullif(cells[list_position(header, 'SUBSECTION')], '')",
    ),
    ("ruling", "RULING", "nullif(cells[list_position(header, 'RULING')], '')"),
    ("ntee_cd", "NTEE_CD", "nullif(cells[list_position(header, 'NTEE_CD')], '')"),
    ("asset_amt", "ASSET_AMT", "loaded.asset_amt"),
    ("income_amt", "INCOME_AMT", "loaded.income_amt"),
]
_UPDATED_FIELDS = ",".join(
    _UPDATED_FIELD_TEMPLATE.format(fact=field, header=header, new=expr)
    for field, header, expr in _RELEASE_FIELDS
)

EXTEND_REGISTRY_MASTER = f"""
WITH {REGISTRY_RECORDS}, {REGISTRY_ENTRIES},
loaded AS (SELECT * FROM ({REGISTRY_VALIDATED_LOAD}) WHERE outcome = 'loaded'),
changed AS (
    SELECT line.ein, {_UPDATED_FIELDS}
    FROM records AS line
    JOIN loaded USING (file_name, line_no)
    LEFT JOIN entries AS entry ON entry.ein = line.ein
    EXCEPT
    SELECT * EXCLUDE (row_id) FROM entries
)
SELECT (SELECT coalesce(max(row_id), 0) FROM registry_master)
       + row_number() OVER (ORDER BY ein) AS row_id, *
FROM changed
"""

REGISTRY_COLUMN_PROFILE = f"""
WITH {REGISTRY_RECORDS},
named_cells AS (
    SELECT file_name, column_name, nullif(cells[list_position(header, column_name)], '') AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM records)
    WHERE verdict = 'read' AND column_name <> ''
)
SELECT column_name, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
       count(cell) AS n_filled, count(DISTINCT cell) AS n_distinct,
       CAST(max(length(cell)) AS INTEGER) AS max_length
FROM named_cells
GROUP BY column_name
"""

REGISTRY_KEY_CONFLICTS = f"""
WITH {REGISTRY_RECORDS}
SELECT ein, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT name) AS n_names,
       coalesce(string_agg(DISTINCT state, ',' ORDER BY state), '') AS states,
       count(DISTINCT name) > 1 OR count(DISTINCT state) > 1 AS conflict
FROM records
WHERE ein <> 'EIN'
GROUP BY ein
HAVING count(*) > 1
"""

REGISTRY_RELEASE_DIFF = f"""
WITH {REGISTRY_RECORDS}, {REGISTRY_ENTRIES},
newer AS (
    SELECT * FROM records WHERE regexp_full_match(ein, '[0-9]{{9}}')
    QUALIFY row_number() OVER (PARTITION BY ein ORDER BY n_filled DESC, file_name, line_no) = 1
),
older AS (SELECT * FROM entries WHERE regexp_full_match(ein, '[0-9]{{9}}')),
compared AS (
    SELECT coalesce(older.ein, newer.ein) AS ein,
           CASE WHEN older.ein IS NULL THEN 'added'
                WHEN newer.ein IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',', if(older.name IS DISTINCT FROM newer.name, 'name', NULL),
                          if(older.street IS DISTINCT FROM newer.street, 'street', NULL),
                          if(older.city IS DISTINCT FROM newer.city, 'city', NULL),
                          if(older.state IS DISTINCT FROM newer.state, 'state', NULL),
                          if(older.zip IS DISTINCT FROM newer.zip, 'zip', NULL)) AS differing,
           older.state AS old_state, newer.state AS new_state
    FROM older FULL JOIN newer ON older.ein = newer.ein
)
SELECT ein, change, if(change = 'changed', differing, NULL) AS changed_fields, old_state, new_state
FROM compared
WHERE change <> 'changed' OR differing <> ''
"""

# Keyed writes

UPSERT_REPLACE = f"""
SELECT {PROFILE} FROM (SELECT DISTINCT * FROM charity_writes)
QUALIFY ein IS NULL OR seq = max(seq) OVER (PARTITION BY ein)
UNION ALL
SELECT {PROFILE} FROM charities ANTI JOIN charity_writes USING (ein)
"""

INSERT_IGNORE = f"""
SELECT {PROFILE} FROM (SELECT DISTINCT * FROM charity_writes) ANTI JOIN charities USING (ein)
QUALIFY ein IS NULL OR seq = min(seq) OVER (PARTITION BY ein)
UNION ALL
SELECT {PROFILE} FROM charities
"""

INSERT_ABORT = """
WITH calls AS (SELECT DISTINCT seq, ein FROM charity_writes),
decided AS (
    SELECT seq, ein, min(seq) OVER (PARTITION BY ein) AS lowest_seq,
           CASE WHEN ein IN (SELECT ein FROM charities) THEN 'conflict_stored'
                WHEN ein IS NOT NULL AND lowest_seq < seq THEN 'conflict_batch'
                ELSE 'written' END AS outcome
    FROM calls
)
SELECT seq, ein, outcome, if(outcome = 'conflict_batch', lowest_seq, NULL) AS first_seq
FROM decided
"""

REMOVE_CHARITIES = (
    f"SELECT {PROFILE} FROM charities ANTI JOIN charity_removals USING (ein)"
)

CHARITY_TABLE_LIFECYCLE = """
SELECT seq, ein, name, rating,
       coalesce(rating > 80 AND NOT isnan(rating), false) AS high_rated,
       coalesce(ein IN (SELECT ein FROM charity_removals), false) AS removed
FROM (SELECT DISTINCT * FROM charity_writes)
QUALIFY ein IS NULL OR seq = max(seq) OVER (PARTITION BY ein)
"""

# Database

HIGH_RATED_CHARITIES = (
    f"SELECT {PROFILE} FROM charities WHERE rating > 80 AND NOT isnan(rating)"
)

AID_BY_STATUS_AND_REVIEW = """
SELECT coalesce(nonprofit_status, 'unknown') AS nonprofit_status,
       coalesce(review, 'unknown') AS review,
       count(*) AS n_charities,
       avg(rating) FILTER (rating BETWEEN 0 AND 100) AS avg_rating
FROM charities
WHERE regexp_matches(categories, '[Aa][Ii][Dd]')
GROUP BY 1, 2
"""

UNFILLED_STANDARD_COLUMNS = """
NULL::VARCHAR AS geography, NULL::VARCHAR AS vision, NULL::VARCHAR AS programs_summary,
NULL::VARCHAR AS outcomes, NULL::VARCHAR AS impact, NULL::VARCHAR AS funding_needs,
NULL::VARCHAR AS match_rating, NULL::VARCHAR AS fundable_projects
"""

STANDARDIZE_CHARITIES = f"""
SELECT {PROFILE}, ein AS id, NULL::VARCHAR AS budget, categories AS cause,
       {UNFILLED_STANDARD_COLUMNS}
FROM charities
"""

STANDARDIZE_LEGACY = f"""
SELECT * REPLACE (coalesce(ein, id) AS id, coalesce(categories, cause) AS cause),
       {UNFILLED_STANDARD_COLUMNS}
FROM legacy_charities
"""

FILL_BUDGET_GEOGRAPHY = f"""
WITH {REGISTRY_ENTRIES}
SELECT charities.ein AS id, charities.name, categories AS cause, income_amt AS budget,
       nullif(concat_ws(', ', nullif(city, ''), nullif(state, '')), '') AS geography,
       row_id IS NOT NULL AS in_registry
FROM charities LEFT JOIN entries ON entries.ein = charities.ein
WHERE charities.ein IS NOT NULL
"""

MERGE_LEGACY_ROWS = """
WITH pooled AS (
    SELECT *, NULL AS row_id FROM charities
    UNION ALL BY NAME
    SELECT * EXCLUDE (phone_number, id, cause, budget), phone_number AS phone FROM legacy_charities
)
SELECT ein,
       any_value(name ORDER BY row_id DESC NULLS FIRST) AS name,
       any_value(rating ORDER BY row_id DESC NULLS FIRST) AS rating,
       any_value(categories ORDER BY row_id DESC NULLS FIRST) AS categories,
       any_value(website ORDER BY row_id DESC NULLS FIRST) AS website,
       any_value(address ORDER BY row_id DESC NULLS FIRST) AS address,
       any_value(phone ORDER BY row_id DESC NULLS FIRST) AS phone,
       any_value(mission ORDER BY row_id DESC NULLS FIRST) AS mission,
       any_value(review ORDER BY row_id DESC NULLS FIRST) AS review,
       any_value(nonprofit_status ORDER BY row_id DESC NULLS FIRST) AS nonprofit_status,
       CASE count(row_id) WHEN 0 THEN 'stored' WHEN count(*) THEN 'legacy' ELSE 'both' END AS source
FROM pooled
WHERE ein <> ''
GROUP BY ein
"""

CLEAN_STORED_PROFILES = r"""
WITH unescaped AS (
    SELECT ein, rating, charities AS stored,
           replace(replace(replace(replace(COLUMNS('^(categories|website|address|phone|mission)$'),
               'u0026', '&'), 'u0027', ''''), 'u003c', '<'), 'u003e', '>')
    FROM charities
),
parts AS (
    SELECT *, string_split(categories, ', ') AS causes,
           if(regexp_matches(address, '^None [^,]+ (None)?,'), address,
              regexp_replace(address, '^None ', ' ')) AS line
    FROM unescaped
),
cleaned AS (
    SELECT ein, stored, if(rating BETWEEN 0 AND 100, rating, NULL) AS rating,
           array_to_string(
               [cause FOR cause, place IN causes IF list_position(causes, cause) = place], ', '
           ) AS categories,
           regexp_replace(regexp_replace(regexp_replace(replace(line, ' None, ', ' , '),
               ', None( [^ ]* [^ ]*)$', ', \1'), ' None( [^ ]*)$', ' \1'), ' None$', ' ')
               AS address,
           website, phone, mission
    FROM parts
)
SELECT ein, rating, categories, website, address, phone, mission,
       concat_ws(',', if(rating IS DISTINCT FROM stored.rating, 'rating', NULL),
                      if(categories <> stored.categories, 'categories', NULL),
                      if(website <> stored.website, 'website', NULL),
                      if(address <> stored.address, 'address', NULL),
                      if(phone <> stored.phone, 'phone', NULL),
                      if(mission <> stored.mission, 'mission', NULL)) AS changed_fields
FROM cleaned
WHERE changed_fields <> ''
"""

# Captures

ARCHIVE_PAGES = """
SELECT DISTINCT seq, url, strlen(coalesce(html, '')) AS n_bytes,
       sha256(coalesce(html, '')) AS sha256
FROM page_captures
WHERE status < 400
"""

COMPACT_PAGE_ARCHIVE = """
WITH usable AS (
    SELECT DISTINCT seq, url, fetched_at, html FROM page_captures WHERE status < 400 AND html <> ''
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, seq)
              - row_number() OVER (PARTITION BY url, html ORDER BY fetched_at, seq) AS stretch
    FROM usable
)
SELECT first(seq ORDER BY fetched_at, seq) AS first_seq, url, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS n_captures, sha256(html) AS sha256
FROM numbered
GROUP BY url, html, stretch
"""

# Reconciliation

# Normalize `raw_key` to a nine-digit EIN, or null if it cannot be repaired.
REPAIRED_KEY = r"""
lpad(nullif(regexp_extract(
    replace(regexp_replace(trim(split_part(raw_key, ',', 1), ' '), '\.0$', ''), '-', ''),
    '^[0-9]{1,9}$'
), ''), 9, '0')
"""

REPAIR_KEYS = f"""
WITH {LISTED_KEYS},
damaged AS (
    SELECT ein AS raw_key, count(*) AS n_lines
    FROM listed WHERE NOT regexp_full_match(ein, '[0-9]{{9}}') GROUP BY ein
)
SELECT *, coalesce(ein IN (SELECT ein FROM registry_master), false) AS in_registry
FROM (SELECT raw_key, n_lines, {REPAIRED_KEY} AS ein FROM damaged)
"""

PRUNE_DELISTED = f"""
WITH {REGISTRY_RECORDS},
released AS (SELECT ein AS raw_key FROM records)
SELECT ein, name, rating
FROM charities
SEMI JOIN registry_master USING (ein)
ANTI JOIN (SELECT raw_key AS ein FROM released UNION SELECT {REPAIRED_KEY} FROM released)
    USING (ein)
"""

REGISTRY_PROFILE_MISMATCHES = f"""
WITH {REGISTRY_ENTRIES},
paired AS (
    SELECT ein, charities.name AS profile_name, entries.name AS registry_name,
           nullif(regexp_extract(address, ' ([A-Z][A-Z]) [0-9]+$', 1), '') AS profile_state,
           state AS registry_state
    FROM charities JOIN entries USING (ein)
)
SELECT *,
       coalesce(upper(regexp_replace(profile_name, '[^A-Za-z0-9]', '', 'g'))
                <> upper(regexp_replace(registry_name, '[^A-Za-z0-9]', '', 'g')),
                false) AS name_differs,
       coalesce(profile_state <> upper(regexp_replace(registry_state, '[^A-Za-z]', '?', 'g')),
                false) AS state_differs
FROM paired
WHERE name_differs OR state_differs
"""

LINK_KEYLESS_ROWS = """
WITH keyless AS (
    SELECT row_id, nullif(regexp_extract(address, '[0-9]{5}$'), '') AS zip,
           nullif(upper(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM legacy_charities
    WHERE coalesce(ein, '') = ''
),
listings AS (
    SELECT ein, zip[:5] AS zip,
           nullif(upper(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')), '') AS listed_name
    FROM registry_master
    WHERE regexp_full_match(ein, '[0-9]{9}')
),
matches AS (
    SELECT row_id, ein, levenshtein(name, listed_name) AS distance
    FROM keyless JOIN listings USING (zip)
    WHERE distance <= 2
)
SELECT row_id, first(ein ORDER BY distance, ein) AS ein, CAST(min(distance) AS INTEGER) AS distance,
       count(DISTINCT ein) AS n_matches
FROM keyless LEFT JOIN matches USING (row_id)
GROUP BY row_id
"""

# Reports

STATE_COVERAGE = f"""
WITH {REGISTRY_ENTRIES}, {LISTED_KEYS},
tested AS (
    SELECT coalesce(state, 'unknown') AS state,
           ein IN (SELECT ein FROM listed) AS is_listed,
           'https://ratings.example.org/ein/' || ein
               IN (SELECT url FROM page_captures WHERE status < 400 AND html <> '') AS is_fetched,
           ein IN (SELECT ein FROM charities) AS is_stored,
           ein IN (SELECT ein FROM charities WHERE rating > 80 AND NOT isnan(rating)) AS is_high
    FROM entries
)
SELECT state, count(*) AS n_registered, count(*) FILTER (is_listed) AS n_listed,
       count(*) FILTER (is_fetched) AS n_fetched, count(*) FILTER (is_stored) AS n_stored,
       count(*) FILTER (is_high) AS n_high_rated
FROM tested
GROUP BY state
"""

REGISTRY_GROUP_SUMMARY = f"""
WITH {REGISTRY_ENTRIES}
SELECT group_no, count(*) AS n_members, count(DISTINCT state) AS n_states,
       CAST(sum(income_amt) AS DOUBLE) AS total_income,
       first(entries.ein ORDER BY income_amt DESC, entries.ein)
           FILTER (income_amt IS NOT NULL) AS largest_ein,
       count(charities.ein) AS n_stored,
       avg(rating) FILTER (rating BETWEEN 0 AND 100) AS avg_rating
FROM entries LEFT JOIN charities ON charities.ein = entries.ein
WHERE group_no <> '0000'
GROUP BY group_no
"""

CAUSE_RATING_SUMMARY = """
SELECT cause, count(*) AS n_charities, count(rating) AS n_rated,
       count(*) FILTER (rating > 80) AS n_high_rated,
       avg(rating) AS avg_rating, median(rating) AS median_rating
FROM (
    SELECT unnest(list_distinct(string_split(categories, ', '))) AS cause,
           if(rating BETWEEN 0 AND 100, rating, NULL) AS rating
    FROM charities
)
WHERE cause <> ''
GROUP BY cause
"""

TOP_RATED_BY_STATE_CAUSE = f"""
WITH {REGISTRY_ENTRIES},
contenders AS (
    SELECT state, unnest(list_distinct(string_split(categories, ', '))) AS cause,
           ein, charities.name, rating
    FROM charities JOIN entries USING (ein)
    WHERE rating BETWEEN 0 AND 100 AND state IS NOT NULL
)
SELECT state, cause, CAST(row_number() OVER ranking AS INTEGER) AS place, ein, name, rating
FROM contenders
WHERE cause <> ''
WINDOW ranking AS (PARTITION BY state, cause ORDER BY rating DESC, ein)
QUALIFY place <= 5
"""

PEER_RATING_PERCENTILES = f"""
WITH {REGISTRY_ENTRIES},
rated AS (
    SELECT ein, if(regexp_matches(ntee_cd, '^[A-Z]'), ntee_cd[1], 'unknown') AS sector,
           CAST(if(income_amt > 0, length(income_amt::VARCHAR), 0) AS INTEGER) AS income_digits,
           rating
    FROM charities JOIN entries USING (ein)
    WHERE rating BETWEEN 0 AND 100
)
SELECT own.ein, sector, income_digits, own.rating, count(*) AS n_peers,
       avg(sign(own.rating - peer.rating) + 1) / 2 AS percentile
FROM rated AS own JOIN rated AS peer USING (sector, income_digits)
GROUP BY ALL
"""

PROFILE_QUALITY_REPORT = """
WITH tested AS (
    SELECT ein,
           coalesce(ein, '') = '' AS no_key,
           NOT regexp_full_match(ein, '|[0-9]{9}') AS malformed_key,
           regexp_full_match(coalesce(name, ''), ' *') AS no_name,
           rating NOT BETWEEN 0 AND 100 AS rating_out_of_range,
           len(string_split(categories, ', ')) > list_unique(string_split(categories, ', '))
               AS repeated_cause,
           phone <> '' AND NOT (regexp_full_match(phone, '[^0-9]*([0-9][^0-9]*){10}')
                                AND regexp_matches(phone, '[1-9]')) AS unusable_phone,
           regexp_full_match(website, '[^.]+') AS unusable_website,
           NOT regexp_matches(address, '^$| [0-9]{5}(-[0-9]{4})?$') AS address_without_zip,
           regexp_matches(concat_ws(' ', categories, website, address, phone, mission),
                          'u0026|u0027|u003c|u003e') AS lost_escape,
           regexp_matches(address, ' None, |, None [^ ]* [^ ]*$| None( [^ ]*)?$')
           OR address LIKE 'None %' AND NOT regexp_matches(address, '^None [^,]+ (None)?,')
               AS printed_none
    FROM charities
)
SELECT fault, count(*) FILTER (is_faulty) AS n_profiles, n_profiles / count(*) AS share,
       min(ein) FILTER (is_faulty) AS example_ein
FROM tested UNPIVOT INCLUDE NULLS (is_faulty FOR fault IN (COLUMNS(* EXCLUDE (ein))))
GROUP BY fault
"""

MISSION_SEARCH = """
WITH words AS (
    SELECT ein, name, lower(unnest(regexp_extract_all(mission, '[A-Za-z]+'))) AS word
    FROM charities
    WHERE ein IS NOT NULL
),
missions AS (
    SELECT ein, count(*) AS n_words, count(*) OVER () AS n_missions,
           avg(count(*)) OVER () AS mean_words
    FROM words GROUP BY ein
),
hits AS (
    SELECT ein, name, count(*) AS f, count(*) OVER (PARTITION BY word) AS d
    FROM words WHERE word IN ('tutoring', 'mentor', 'children') GROUP BY ein, name, word
)
SELECT ein, name, CAST(count(*) AS INTEGER) AS n_terms,
       sum(ln(1 + (n_missions - d + 0.5) / (d + 0.5))
           * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * n_words / mean_words))) AS score
FROM hits JOIN missions USING (ein)
GROUP BY ein, name
"""
