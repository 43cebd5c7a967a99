-- uses: checked_staged_plays
WITH counted AS (
    SELECT date_trunc('week', played_ts)::DATE AS week_start, track_id
    FROM checked_staged_plays
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, played_at ORDER BY received_at, batch_id, track_id) = 1
)
SELECT week_start,
    (row_number() OVER (
        PARTITION BY week_start
        ORDER BY count(*) DESC, track_name NULLS LAST, artist_name NULLS LAST
    ))::INTEGER AS rank,
    track_name, artist_name, count(*) AS plays
FROM counted JOIN dim_tracks USING (track_id)
GROUP BY week_start, track_name, artist_name
QUALIFY rank <= 5
