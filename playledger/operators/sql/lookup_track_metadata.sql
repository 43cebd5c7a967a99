-- uses: uncached_track_ids, usable_responses
SELECT track_id, track_name, artist_name, artist_id, album_name, popularity, response_id
FROM usable_responses JOIN uncached_track_ids USING (track_id)
WHERE place = 1
