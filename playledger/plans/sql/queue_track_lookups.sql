-- uses: accepted_plays, loaded_tracks
SELECT track_id, count(DISTINCT (listener_id, played_at)) AS plays,
    min(fetched_at) AS first_seen_at,
    track_id NOT IN (SELECT track_id FROM loaded_tracks) AS pending,
    (
        SELECT http_status FROM track_responses r WHERE r.track_id = p.track_id
        ORDER BY r.fetched_at DESC, response_id DESC LIMIT 1
    ) AS last_status
FROM accepted_plays p
WHERE is_new AND track_id NOT IN (SELECT track_id FROM dim_tracks)
GROUP BY track_id
