-- The dimension row that each uncached track would get from its first usable response.
-- uses: usable_responses
SELECT track_id, track_name, artist_name, artist_id, album_name, popularity
FROM usable_responses ANTI JOIN dim_tracks USING (track_id)
WHERE place = 1
