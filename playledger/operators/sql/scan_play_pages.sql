-- uses: parsed_pages, page_plays
WITH nested AS (
    SELECT page_id, list(
        struct_pack(item_index, played_at, track_id, track_name, artist_name, duration_ms)
        ORDER BY item_index) AS plays
    FROM page_plays
    GROUP BY page_id
)
SELECT page_id, listener_id, fetched_at, broken, len(items) AS item_count,
    coalesce(plays, []) AS plays
FROM parsed_pages LEFT JOIN nested USING (page_id)
