-- uses: accepted_plays, usable_responses
WITH latest AS (
    SELECT listener_id, played_at, track_id, duration_ms, played_ts
    FROM accepted_plays
    WHERE place = 1
    QUALIFY row_number() OVER (
        PARTITION BY listener_id ORDER BY played_ts DESC, track_id, played_at) <= 50
)
SELECT latest.*, track_name, artist_name, artist_id, album_name, popularity
FROM latest LEFT JOIN (SELECT * FROM usable_responses WHERE place = 1) USING (track_id)
