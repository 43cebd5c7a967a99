-- uses: page_items
SELECT page_id, item_index, listener_id FROM page_items WHERE NOT is_play
