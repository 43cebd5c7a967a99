-- uses: page_plays, validate_landed_pages, cursors
WITH seen AS (
    SELECT p.listener_id, played_at, track_id, duration_ms, played_ts,
        count(DISTINCT page_id) AS pages, bool_or(verdict = 'passed') AS loadable
    FROM page_plays p JOIN validate_landed_pages USING (page_id)
    WHERE is_valid
    GROUP BY ALL
)
SELECT s.* EXCLUDE (played_ts),
    CASE WHEN f.track_id = s.track_id AND f.duration_ms = s.duration_ms THEN 'stored'
        WHEN f.played_at IS NOT NULL THEN 'conflict'
        WHEN epoch_ms(date_trunc('millisecond', played_ts)) <= cursor_ms THEN 'missed'
        ELSE 'pending' END AS status
FROM seen s
LEFT JOIN fact_listening_history f USING (listener_id, played_at)
LEFT JOIN cursors USING (listener_id)
