-- uses: lookup_track_metadata
SELECT *, false AS added FROM dim_tracks
UNION ALL
SELECT * EXCLUDE (response_id), true FROM lookup_track_metadata
