-- uses: usable_responses
WITH changed AS (
    SELECT track_id, track_name, artist_name, artist_id, album_name, popularity
    FROM usable_responses
    WHERE age = 1
    EXCEPT SELECT * FROM dim_tracks
)
SELECT *, CASE WHEN track_id IN (SELECT track_id FROM dim_tracks) THEN 'updated'
    ELSE 'inserted' END AS action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM dim_tracks ANTI JOIN changed USING (track_id)
