-- uses: rolling_window
SELECT * EXCLUDE (play_date) FROM rolling_window JOIN dim_tracks USING (track_id)
