"""Brute-force DuckDB reference implementations of the corpus queries that have exact results."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referred AS (
    SELECT *,
        if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

TEXTS_WITHOUT_REPEATED_RUNS = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), pairs AS (
    SELECT *, lead(line) OVER (PARTITION BY doc_id ORDER BY number) AS next_line
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), copies AS (
    SELECT doc_id, number,
        next_line IS NOT NULL AND row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, number) > 1 AS later,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) >= 3
            AND row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS alone
    FROM pairs
), marked AS (
    SELECT doc_id, number, alone OR later OR lag(later, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS gone
    FROM copies
), runs AS (
    SELECT doc_id, min(number) AS low, max(number) AS high, count(*) AS size
    FROM (SELECT *, sum((NOT gone)::INT) OVER (PARTITION BY doc_id ORDER BY number) AS run FROM marked)
    WHERE gone GROUP BY doc_id, run
), remaining AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) AS rest
    FROM lines ANTI JOIN runs ON lines.doc_id = runs.doc_id AND number BETWEEN low AND high
    GROUP BY doc_id
), totals AS (
    SELECT doc_id, sum(size) AS removed_lines, count(*) AS removed_runs FROM runs GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(removed_lines, 0)::BIGINT AS removed_lines, coalesce(removed_runs, 0) AS removed_runs
FROM documents LEFT JOIN remaining USING (doc_id) LEFT JOIN totals USING (doc_id)
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM intersections JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, size
"""
