-- uses: validate_landed_pages, accepted_plays, loaded_facts, loaded_tracks
SELECT 'pages_received' AS metric, count(*) AS n FROM validate_landed_pages
UNION ALL SELECT 'pages_rejected', count(*) FROM validate_landed_pages
    WHERE verdict IN ('broken', 'rejected')
UNION ALL SELECT 'items_received', coalesce(sum(item_count), 0)::BIGINT FROM validate_landed_pages
UNION ALL SELECT 'rows_validated', count(*) FROM accepted_plays
UNION ALL SELECT 'plays_added', count(*) FROM loaded_facts WHERE added
UNION ALL SELECT 'uncached_ids', count(DISTINCT track_id)
    FROM accepted_plays ANTI JOIN dim_tracks USING (track_id) WHERE is_new
UNION ALL SELECT 'tracks_added', count(*) FROM loaded_tracks ANTI JOIN dim_tracks USING (track_id)
UNION ALL SELECT 'stored_plays', count(*) FROM loaded_facts
UNION ALL SELECT 'stored_tracks', count(*) FROM loaded_tracks
