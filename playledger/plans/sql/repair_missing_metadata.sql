-- uses: cacheable_tracks
WITH missing AS (
    SELECT track_id, count(*) AS plays
    FROM fact_listening_history ANTI JOIN dim_tracks USING (track_id)
    WHERE track_id IS NOT NULL
    GROUP BY track_id
), latest AS (
    SELECT track_id, http_status
    FROM track_responses
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT track_id, plays,
    CASE WHEN c.track_id IS NOT NULL THEN 'repaired' WHEN http_status IS NULL THEN 'never_asked'
        WHEN http_status = 404 THEN 'not_found' WHEN http_status = 200 THEN 'bad_document'
        ELSE 'failed' END AS outcome,
    track_name, artist_name, artist_id, album_name, popularity
FROM missing LEFT JOIN cacheable_tracks c USING (track_id) LEFT JOIN latest USING (track_id)
