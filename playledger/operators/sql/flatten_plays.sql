-- uses: page_plays
SELECT page_id, item_index, listener_id, played_at, track_id, track_name, artist_name, duration_ms
FROM page_plays
