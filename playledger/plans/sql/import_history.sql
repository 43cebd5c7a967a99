-- uses: timed_facts, checked_staged_plays, usable_responses
WITH plays AS (
    FROM (
        SELECT listener_id, played_at, track_id, duration_ms, played_ts FROM timed_facts
        UNION ALL
        SELECT listener_id, played_at, track_id, duration_ms, played_ts FROM checked_staged_plays
    )
    WHERE played_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, played_at ORDER BY track_id NULLS LAST, duration_ms NULLS LAST
    ) = 1
), tracks AS (
    FROM (
        FROM dim_tracks
        UNION ALL
        SELECT track_id, track_name, artist_name, artist_id, album_name, popularity
        FROM usable_responses
    )
    QUALIFY row_number() OVER (
        PARTITION BY track_id
        ORDER BY track_name NULLS LAST, artist_name NULLS LAST, artist_id NULLS LAST,
            album_name NULLS LAST, popularity NULLS LAST
    ) = 1
)
SELECT * FROM plays LEFT JOIN tracks USING (track_id)
