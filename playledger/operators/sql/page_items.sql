-- One row per item of a page. It is a play if its track is an object with at least one key.
-- uses: parsed_pages
SELECT *, coalesce(len(json_keys(item, '$.track')) > 0, false) AS is_play
FROM (
    SELECT page_id, listener_id, fetched_at,
        unnest(range(len(items)))::INTEGER AS item_index, unnest(items) AS item
    FROM parsed_pages
)
