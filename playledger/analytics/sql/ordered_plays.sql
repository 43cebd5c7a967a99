-- The facts that have a time, each with what the listener played before and after.
-- uses: timed_facts
SELECT *, lag(played_ts) OVER in_order AS previous_ts, lead(played_ts) OVER in_order AS next_ts,
    lead(track_id) OVER in_order AS next_track_id
FROM timed_facts
WHERE played_ts IS NOT NULL
WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_ts, played_at)
