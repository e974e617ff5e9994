WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
windows AS (
    SELECT doc_id, start, bytes[start + 1 : start + 100] AS content
    FROM (SELECT *, unnest(range(octet_length(bytes) - 99)) AS start FROM texts)),
repeats AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, start) > 1),
-- What is kept lies between the end of one repeat and the start of the next, or the text's end.
gaps AS (
    SELECT *, lag(start + 100) OVER (PARTITION BY doc_id ORDER BY start) AS reached
    FROM (SELECT doc_id, start, true AS is_repeat FROM repeats
          UNION ALL SELECT doc_id, octet_length(bytes), false FROM texts)
    QUALIFY reached IS NULL OR start > reached)
SELECT doc_id,
       max(octet_length(bytes)) AS n_bytes,
       (n_bytes - sum(start - coalesce(reached, 0)))::BIGINT AS n_removed,
       count(*) FILTER (is_repeat) AS n_spans,
       sha256(unhex(string_agg(hex(bytes[coalesce(reached, 0) + 1 : start]), '' ORDER BY start)))
           AS kept_sha256
FROM gaps JOIN texts USING (doc_id)
GROUP BY doc_id
