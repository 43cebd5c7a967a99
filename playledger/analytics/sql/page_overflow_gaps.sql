-- uses: parsed_pages, page_plays, cursors
WITH spans AS (
    SELECT page_id, min(played_ts) AS oldest_ts, max(played_ts) AS latest_ts
    FROM page_plays
    GROUP BY page_id
)
SELECT page_id, listener_id,
    greatest(newest_ts, max(latest_ts) OVER (
        PARTITION BY listener_id ORDER BY fetched_at, page_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS known_until,
    oldest_ts, (epoch_us(oldest_ts) - epoch_us(known_until)) // 1000 AS gap_ms
FROM parsed_pages LEFT JOIN spans USING (page_id) LEFT JOIN cursors USING (listener_id)
QUALIFY len(items) >= 50 AND oldest_ts > known_until
