-- uses: usable_responses
SELECT response_id, r.track_id, u.track_id IS NOT NULL AS usable,
    track_name, artist_name, artist_id, album_name, popularity
FROM track_responses r LEFT JOIN usable_responses u USING (response_id)
WHERE http_status = 200
