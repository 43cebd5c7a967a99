-- uses: described_plays, total_listening_time
WITH publishes (publish_no, as_of) AS (
    VALUES (1, TIMESTAMP '2025-01-04 12:00:00'), (2, TIMESTAMP '2025-01-05 00:00:00')
), charted AS (
    FROM publishes JOIN described_plays ON played_ts >= as_of - INTERVAL 7 DAY
), artists AS (
    SELECT publish_no, listener_id, list(struct_pack(artist_name, plays)
        ORDER BY plays DESC, artist_name NULLS LAST)[:5] AS entries
    FROM (SELECT publish_no, listener_id, artist_name, count(*) AS plays FROM charted GROUP BY ALL)
    GROUP BY ALL
), songs AS (
    SELECT publish_no, listener_id, list(struct_pack(track_name, artist_name, plays)
        ORDER BY plays DESC, track_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT publish_no, listener_id, track_name, artist_name, count(*) AS plays
        FROM charted
        GROUP BY ALL
    )
    GROUP BY ALL
), albums AS (
    SELECT publish_no, listener_id, list(struct_pack(album_name, artist_name, plays)
        ORDER BY plays DESC, album_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT publish_no, listener_id, album_name, artist_name, count(*) AS plays
        FROM charted
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT publish_no, listener_id, strftime(as_of, '%Y-%m-%dT%H:%M:%S.%f') AS last_updated,
    t.total_listening_time,
    coalesce(artists.entries, []) AS top_artists_weekly,
    coalesce(songs.entries, []) AS top_tracks_weekly,
    coalesce(albums.entries, []) AS top_albums_weekly
FROM publishes
JOIN total_listening_time t ON t.listener_id IS NOT NULL
LEFT JOIN artists USING (publish_no, listener_id)
LEFT JOIN songs USING (publish_no, listener_id)
LEFT JOIN albums USING (publish_no, listener_id)
