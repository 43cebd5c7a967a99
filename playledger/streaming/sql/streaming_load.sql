-- uses: accepted_plays, cacheable_tracks
SELECT listener_id, played_at, track_id, duration_ms, played_ts,
    track_name, artist_name, artist_id, album_name, popularity
FROM accepted_plays
ANTI JOIN fact_listening_history USING (listener_id, played_at)
LEFT JOIN (SELECT * FROM dim_tracks UNION ALL SELECT * FROM cacheable_tracks) USING (track_id)
WHERE place = 1
