-- uses: timed_facts
SELECT *, plays / sum(plays) OVER (PARTITION BY listener_id) AS share
FROM (
    SELECT listener_id, isodow(played_ts)::INTEGER AS weekday, hour(played_ts)::INTEGER AS hour,
        count(*) AS plays, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
    FROM timed_facts
    WHERE played_ts IS NOT NULL
    GROUP BY ALL
)
