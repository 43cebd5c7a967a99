-- uses: timed_facts
SELECT CASE grouping(listener_id, week_start, play_date)
        WHEN 0 THEN 'day' WHEN 1 THEN 'week' WHEN 3 THEN 'listener' ELSE 'all' END AS level,
    listener_id, week_start, play_date, count(*) AS plays,
    coalesce(sum(duration_ms), 0)::BIGINT AS total_ms, count(DISTINCT track_id) AS distinct_tracks
FROM timed_facts
WHERE played_ts IS NOT NULL
GROUP BY ROLLUP (listener_id, week_start, play_date)
