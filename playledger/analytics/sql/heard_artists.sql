-- Each listener's distinct artists, with the sizes of their audience and of that taste.
SELECT *, count(*) OVER (PARTITION BY artist_id) AS audience,
    count(*) OVER (PARTITION BY listener_id) AS breadth
FROM (
    SELECT DISTINCT listener_id, artist_id
    FROM fact_listening_history JOIN dim_tracks USING (track_id)
    WHERE artist_id IS NOT NULL
)
