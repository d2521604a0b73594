"""Brute-force DuckDB reference queries that return the same rows as the corpus jobs."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach(one, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON reach.other = links.one)
SELECT one AS doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
    one = min(other) AS kept
FROM reach LEFT JOIN sizes ON one = sizes.doc_id
GROUP BY one, n
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark),
split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split
    WHERE doc_id IS NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, width,
        unnest(generate_series(1, len(words) - width + 1)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)),
hit_words AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.first_word, d.first_word + d.width)) AS word_no
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 20
"""

RANKED_DOCUMENTS = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT DISTINCT NULL, item_id, text FROM benchmark),
counts AS (
    SELECT doc_id, item_id, term, count(*) AS tf
    FROM (SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL),
postings AS (
    SELECT doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df,
        sum(tf) OVER (PARTITION BY doc_id) AS n, count(DISTINCT doc_id) OVER () AS n_documents,
        sum(tf) OVER () AS n_terms
    FROM counts WHERE doc_id IS NOT NULL),
scores AS (
    SELECT q.item_id, p.doc_id, sum(q.tf
        * floor(1000 * ln((2 * n_documents + 2)::DOUBLE / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM counts q JOIN postings p USING (term)
    WHERE q.doc_id IS NULL GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""

SOURCE_DIVERGENCE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents),
occurrences AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*) + 1)::HUGEINT // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL),
shares AS (
    SELECT lang, source, term, n, q, 1 + 1000000000 * (coalesce(n, 0) + 1)::HUGEINT
        // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON (s.lang, s.source, s.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""
