-- uses: timed_facts
SELECT CASE WHEN week_start < date_trunc('week', DATE '2025-01-05') THEN 'archive'
        ELSE 'live' END AS location,
    week_start, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
FROM timed_facts
GROUP BY week_start
