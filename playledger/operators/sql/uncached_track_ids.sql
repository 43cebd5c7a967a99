-- uses: distinct_track_ids
SELECT track_id FROM distinct_track_ids EXCEPT SELECT track_id FROM dim_tracks
