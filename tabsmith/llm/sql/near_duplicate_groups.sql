WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words ELSE list_distinct(
        [pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) END AS shingles
    FROM texts),
uses AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM uses a JOIN uses b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a)
SELECT doc_id, max(len(shingles)) AS n_shingles, min(other) AS component_id,
       doc_id = component_id AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
