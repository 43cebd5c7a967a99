-- uses: checked_staged_plays
SELECT time_bucket(INTERVAL 12 HOUR, received_at) AS window_start, count(*) AS rows_received,
    count(*) FILTER (played_at IS NULL OR track_id IS NULL OR track_name IS NULL
        OR artist_name IS NULL OR duration_ms IS NULL) AS null_rows,
    count(played_at) FILTER (played_ts IS NULL) AS bad_time_rows,
    count(*) FILTER (duration_ms <= 0) AS bad_duration_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (played_ts < received_at - INTERVAL 12 HOUR) AS late_rows
FROM checked_staged_plays
GROUP BY 1
