SELECT batch_id, listener_id, played_at, column_name, 'not_null' AS rule, NULL::VARCHAR AS value
FROM (
    SELECT batch_id, listener_id, played_at,
        unnest(['played_at', 'track_id', 'track_name', 'artist_name', 'duration_ms'])
            AS column_name,
        unnest([played_at, track_id, track_name, artist_name, duration_ms::VARCHAR]) AS field
    FROM staged_plays
)
WHERE field IS NULL
