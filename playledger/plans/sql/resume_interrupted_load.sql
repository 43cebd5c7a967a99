-- uses: loaded_facts, loaded_tracks
SELECT track_id, count(played_at) AS plays, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms,
    count(DISTINCT t.track_id) AS dimension_rows, min(track_name) AS track_name
FROM loaded_facts FULL JOIN loaded_tracks t USING (track_id)
GROUP BY 1
