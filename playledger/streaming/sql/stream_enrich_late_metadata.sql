-- uses: checked_staged_plays, usable_responses
WITH waiting AS (
    SELECT listener_id, played_at, track_id, min(received_at) AS received_at
    FROM checked_staged_plays ANTI JOIN dim_tracks USING (track_id)
    WHERE is_valid
    GROUP BY ALL
)
SELECT listener_id, played_at, track_id, received_at,
    response_id, track_name, artist_name, album_name,
    CASE WHEN response_id IS NOT NULL
        THEN greatest(epoch_us(fetched_at) - epoch_us(received_at), 0) // 1000
    END AS wait_ms
FROM waiting LEFT JOIN (SELECT * FROM usable_responses WHERE place = 1) USING (track_id)
