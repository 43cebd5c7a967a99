WITH places AS (
    SELECT doc_id, unnest(words) AS word, unnest(generate_series(1, len(words))) AS place,
        unnest([
            array_to_string(words[i:i + 19], ' ') FOR i IN generate_series(1, len(words) - 19)
        ]) AS sequence
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
), repeats AS (
    SELECT doc_id, place, word, sequence IS NOT NULL
        AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING
    ) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
