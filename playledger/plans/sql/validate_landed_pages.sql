-- uses: parsed_pages, page_plays
WITH counted AS (
    SELECT page_id, p.listener_id, broken, len(items) AS item_count, count(is_valid) AS plays,
        count(*) FILTER (NOT is_valid) AS invalid_plays
    FROM parsed_pages p LEFT JOIN page_plays USING (page_id)
    GROUP BY ALL
)
SELECT page_id, listener_id, item_count, item_count - plays AS skipped_items, plays, invalid_plays,
    CASE WHEN broken THEN 'broken' WHEN invalid_plays > 0 THEN 'rejected'
        WHEN plays = 0 THEN 'empty' ELSE 'passed' END AS verdict
FROM counted
