WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE item_id IS NOT NULL AND len(words) > 0),
windows AS (
    SELECT doc_id, item_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(
               range(len(words) - size + 1), lambda i: array_to_string(words[i + 1:i + size], ' '))) AS phrase
    FROM texts, sizes WHERE item_id IS NULL OR size = least(len(words), 10)),
hits AS (
    SELECT document.doc_id, item.item_id, unnest(range(document.start, document.start + document.size)) AS word
    FROM windows AS document JOIN windows AS item USING (phrase)
    WHERE document.item_id IS NULL AND item.item_id IS NOT NULL),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id) WHERE item_id IS NULL
