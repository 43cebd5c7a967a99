-- Follows each listener's runs one after another, carrying the cursor and the count along.
-- uses: parsed_pages, page_plays, validate_landed_pages, cursors
WITH RECURSIVE offered AS (
    SELECT page_id, list(epoch_ms(date_trunc('millisecond', played_ts))) AS times
    FROM (SELECT DISTINCT page_id, played_at, played_ts FROM page_plays)
    GROUP BY page_id
), runs AS (
    SELECT page_id, p.listener_id, verdict IN ('broken', 'rejected') AS rejected,
        CASE WHEN verdict = 'passed' THEN times ELSE [] END AS times,
        row_number() OVER (PARTITION BY p.listener_id ORDER BY fetched_at, page_id) AS turn
    FROM parsed_pages p JOIN validate_landed_pages USING (page_id) LEFT JOIN offered USING (page_id)
), state (listener_id, turn, cursor_ms, stored) AS (
    SELECT listener_id, 0::BIGINT, cursor_ms, coalesce(stored_plays, 0)
    FROM (SELECT DISTINCT listener_id FROM runs) LEFT JOIN cursors USING (listener_id)
    UNION ALL
    SELECT s.listener_id, r.turn, greatest(s.cursor_ms, list_max(times)),
        stored + len(list_filter(times, lambda t: s.cursor_ms IS NULL OR t > s.cursor_ms))
    FROM state s JOIN runs r ON r.listener_id = s.listener_id AND r.turn = s.turn + 1
)
SELECT page_id, r.listener_id, prior.cursor_ms,
    CASE WHEN rejected THEN 'rejected' WHEN later.stored > prior.stored THEN 'loaded'
        ELSE 'nothing_new' END AS status,
    later.stored - prior.stored AS plays_added, later.stored AS plays_stored
FROM runs r
JOIN state prior ON prior.listener_id = r.listener_id AND prior.turn = r.turn - 1
JOIN state later ON later.listener_id = r.listener_id AND later.turn = r.turn
