-- uses: timed_facts, new_staged_facts
SELECT date_trunc('week', played_ts)::DATE AS week_start, track_id, count(*) AS plays,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_ms, count(*) FILTER (added) AS plays_added
FROM (
    SELECT played_ts, track_id, duration_ms, false AS added FROM timed_facts
    UNION ALL
    SELECT played_ts, track_id, duration_ms, true FROM new_staged_facts
)
WHERE played_ts IS NOT NULL AND track_id IS NOT NULL
GROUP BY ALL
