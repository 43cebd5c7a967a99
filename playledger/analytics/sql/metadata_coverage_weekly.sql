-- uses: timed_facts
SELECT week_start, count(*) AS plays,
    count(*) FILTER (d.track_id IS NULL) AS unmatched_plays,
    count(DISTINCT f.track_id) FILTER (d.track_id IS NULL) AS unmatched_tracks,
    count(DISTINCT listener_id) FILTER (d.track_id IS NULL) AS affected_listeners,
    coalesce(sum(duration_ms) FILTER (d.track_id IS NULL), 0)::BIGINT AS unmatched_ms,
    count(d.track_id) / count(*) AS coverage
FROM timed_facts f LEFT JOIN dim_tracks d USING (track_id)
GROUP BY week_start
