-- uses: checked_staged_plays
SELECT * EXCLUDE (played_ts, is_valid),
    CASE WHEN is_valid THEN 'released' ELSE 'quarantine' END AS destination,
    list_where(
        ['played_at', 'track_id', 'track_name', 'artist_name', 'duration_ms'],
        [played_ts IS NULL, track_id IS NULL, track_name IS NULL, artist_name IS NULL,
            coalesce(duration_ms <= 0, true)]
    ) AS faulty_columns
FROM checked_staged_plays
QUALIFY NOT bool_and(is_valid) OVER (PARTITION BY batch_id)
