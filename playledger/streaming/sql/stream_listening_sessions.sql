-- uses: checked_staged_plays
WITH paused AS (
    SELECT *, played_ts > lag(played_ts) OVER in_order + INTERVAL 30 MINUTE AS opens
    FROM (
        SELECT DISTINCT listener_id, played_at, played_ts FROM checked_staged_plays WHERE is_valid
    )
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_ts, played_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY listener_id ORDER BY played_ts) AS session
    FROM paused
)
SELECT listener_id, min(played_ts) AS first_ts, max(played_ts) AS last_ts, count(*) AS plays
FROM numbered
GROUP BY listener_id, session
