"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
holders AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS holder
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(holder IS NULL, 'response', 'revisit') AS record_type, holder AS refers_to
FROM holders
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
words AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM texts),
shingles AS (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda place:
            concat_ws(' ', words[place], words[place + 1], words[place + 2], words[place + 3], words[place + 4])
    ))) AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""
