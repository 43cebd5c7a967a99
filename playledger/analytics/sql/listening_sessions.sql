-- uses: ordered_plays
WITH numbered AS (
    SELECT *, count(*) FILTER (previous_ts IS NULL OR played_ts > previous_ts + INTERVAL 30 MINUTE)
        OVER (PARTITION BY listener_id ORDER BY played_ts, played_at) AS session_no
    FROM ordered_plays
)
SELECT listener_id, session_no::INTEGER AS session_no,
    min(played_ts) AS first_ts, max(played_ts) AS last_ts, count(*) AS plays,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_ms, count(DISTINCT track_id) AS distinct_tracks
FROM numbered
GROUP BY ALL
