WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
), words AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), windows AS (
    SELECT id AS item_id, word, ahead AS phrase
    FROM onward
    WHERE kind = 'item' AND len(ahead) = least(n_words, 13)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM onward JOIN windows USING (word)
    WHERE kind = 'document' AND ahead[:len(phrase)] = phrase
), totals AS (
    SELECT id, count(DISTINCT hit) AS hit_words, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE kind = 'document'
