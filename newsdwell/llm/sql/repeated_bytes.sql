WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents),
windows AS (
    SELECT doc_id, unnest(range(n_bytes - 49)) AS start,
           unnest(list_transform(range(n_bytes - 49), lambda i: md5_number(bytes[i + 1:i + 50]))) AS content
    FROM (SELECT *, unhex(digits) AS bytes FROM texts)),
repeated AS (
    SELECT doc_id, start, start - lag(start, 1, -51) OVER (PARTITION BY doc_id ORDER BY start) > 50 AS opens
    FROM windows JOIN (SELECT content, min(doc_id) AS first_id FROM windows GROUP BY content) USING (content)
    WHERE doc_id > first_id),
spans AS (
    SELECT doc_id, min(start) AS start, max(start) + 50 AS stop
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY doc_id ORDER BY start) AS span FROM repeated)
    GROUP BY doc_id, span),
cuts AS (
    SELECT doc_id, sum(stop - start) AS n_removed, count(*) AS n_spans,
           list(start ORDER BY start) AS starts, list(stop ORDER BY start) AS stops
    FROM spans GROUP BY doc_id)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed, coalesce(n_spans, 0) AS n_spans,
       sha256(unhex(array_to_string(list_transform(
           list_zip(list_concat([0], stops), list_concat(starts, [n_bytes])),
           lambda kept: substr(digits, 2 * kept[1] + 1, 2 * (kept[2] - kept[1]))), ''))) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc_id)
