-- uses: timed_facts
SELECT listener_id, played_ts, list(played_at ORDER BY played_at) AS spellings,
    count(DISTINCT track_id) AS distinct_tracks,
    coalesce(sum(duration_ms) FILTER (place > 1), 0)::BIGINT AS excess_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id, played_ts ORDER BY played_at) AS place
    FROM timed_facts
    WHERE played_ts IS NOT NULL
)
GROUP BY listener_id, played_ts
HAVING count(*) > 1
