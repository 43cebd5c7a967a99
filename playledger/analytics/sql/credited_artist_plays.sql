-- uses: usable_responses
WITH credits AS (
    SELECT DISTINCT track_id, artist_id AS lead_id,
        unnest(json_extract_string(document, '$.artists[*].id')) AS credited_id
    FROM usable_responses
    WHERE age = 1
)
SELECT credited_id AS artist_id,
    count(*) FILTER (credited_id = lead_id) AS lead_plays,
    count(*) FILTER (credited_id IS DISTINCT FROM lead_id) AS guest_plays,
    count(DISTINCT track_id) AS tracks, count(DISTINCT listener_id) AS listeners
FROM fact_listening_history JOIN credits USING (track_id)
WHERE credited_id IS NOT NULL
GROUP BY credited_id
