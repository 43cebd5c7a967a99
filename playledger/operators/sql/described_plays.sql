-- The facts that have both a time and metadata.
-- uses: timed_facts
SELECT * FROM timed_facts JOIN dim_tracks USING (track_id) WHERE played_ts IS NOT NULL
