-- The dimension after an incremental load.
-- uses: accepted_plays, cacheable_tracks
SELECT * FROM dim_tracks
UNION ALL
SELECT * FROM cacheable_tracks WHERE track_id IN (SELECT track_id FROM accepted_plays WHERE is_new)
