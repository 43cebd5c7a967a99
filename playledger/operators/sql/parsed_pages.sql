-- Each page once, with its items as a list.
SELECT page_id, listener_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    json_type(document) IS DISTINCT FROM 'OBJECT' AS broken,
    CASE WHEN json_type(document, '$.items') = 'ARRAY' THEN json_extract(document, '$.items[*]')
        ELSE [] END AS items
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM play_pages)
