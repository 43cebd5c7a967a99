-- The plays of accepted pages, with how far they lie behind the cursor and their place per key.
-- uses: page_plays, validate_landed_pages, cursors
SELECT *, coalesce(behind_ms < 0, true) AS is_new,
    row_number() OVER (
        PARTITION BY listener_id, played_at ORDER BY fetched_at, page_id, track_id, duration_ms
    ) AS place
FROM (
    SELECT page_id, fetched_at, listener_id, played_at, track_id, duration_ms, played_ts,
        cursor_ms - epoch_ms(date_trunc('millisecond', played_ts)) AS behind_ms
    FROM page_plays LEFT JOIN cursors USING (listener_id)
    WHERE page_id IN (SELECT page_id FROM validate_landed_pages WHERE verdict = 'passed')
)
