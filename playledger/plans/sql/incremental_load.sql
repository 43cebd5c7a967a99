-- uses: loaded_facts, loaded_tracks
SELECT * EXCLUDE (added) FROM loaded_facts LEFT JOIN loaded_tracks USING (track_id) WHERE added
