WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), places AS (
    SELECT doc_id, item_id, len(words) AS n_words,
        unnest(generate_series(1, len(words))) AS place,
        unnest([words[i:i + 9] FOR i IN generate_series(1, len(words))]) AS ahead
    FROM texts
), windows AS (
    SELECT item_id, ahead FROM places WHERE doc_id IS NULL AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT doc_id, w.item_id::VARCHAR AS item_id, unnest(range(place, place + size)) AS word
    FROM places p
    JOIN (SELECT DISTINCT len(ahead) AS size FROM windows) ON size <= len(p.ahead)
    JOIN windows w ON w.ahead = p.ahead[:size]
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
