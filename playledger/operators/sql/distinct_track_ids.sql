SELECT DISTINCT track_id FROM staged_plays WHERE track_id IS NOT NULL
