SELECT artist_id, artist_name,
    count(*) OVER (PARTITION BY artist_name) AS ids_with_name,
    count(*) OVER (PARTITION BY artist_id) AS names_with_id,
    count(DISTINCT track_id) AS tracks, count(played_at) AS plays
FROM dim_tracks LEFT JOIN fact_listening_history USING (track_id)
WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
GROUP BY artist_id, artist_name
QUALIFY ids_with_name > 1 OR names_with_id > 1
