-- uses: checked_staged_plays
SELECT listener_id, played_at, track_id, duration_ms, played_ts, played_ts::DATE AS play_date
FROM checked_staged_plays
