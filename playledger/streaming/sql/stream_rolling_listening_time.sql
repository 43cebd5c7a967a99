-- uses: timed_facts
SELECT listener_id, first_day::TIMESTAMP AS window_start, (first_day + 7)::TIMESTAMP AS window_end,
    count(*) AS plays, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM (
    SELECT *, play_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day
    FROM timed_facts
    WHERE played_ts IS NOT NULL
)
GROUP BY listener_id, first_day
