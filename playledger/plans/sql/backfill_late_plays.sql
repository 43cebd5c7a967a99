-- uses: accepted_plays, cacheable_tracks
SELECT listener_id, played_at, track_id, duration_ms, behind_ms,
    track_id IN (SELECT track_id FROM dim_tracks UNION SELECT track_id FROM cacheable_tracks)
        AS has_metadata
FROM accepted_plays ANTI JOIN fact_listening_history USING (listener_id, played_at)
WHERE NOT is_new AND place = 1
