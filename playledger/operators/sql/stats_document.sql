-- uses: enrich_plays, total_listening_time
WITH artists AS (
    SELECT listener_id, list(struct_pack(artist_name, plays)
        ORDER BY plays DESC, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, artist_name, count(*) AS plays
        FROM enrich_plays
        GROUP BY ALL
    )
    GROUP BY listener_id
), songs AS (
    SELECT listener_id, list(struct_pack(track_name, artist_name, plays)
        ORDER BY plays DESC, track_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, track_name, artist_name, count(*) AS plays
        FROM enrich_plays
        GROUP BY ALL
    )
    GROUP BY listener_id
), albums AS (
    SELECT listener_id, list(struct_pack(album_name, artist_name, plays)
        ORDER BY plays DESC, album_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, album_name, artist_name, count(*) AS plays
        FROM enrich_plays
        GROUP BY ALL
    )
    GROUP BY listener_id
)
SELECT listener_id, '2025-01-05T00:00:00.000000' AS last_updated, t.total_listening_time,
    coalesce(artists.entries, []) AS top_artists_weekly,
    coalesce(songs.entries, []) AS top_tracks_weekly,
    coalesce(albums.entries, []) AS top_albums_weekly
FROM total_listening_time t
LEFT JOIN artists USING (listener_id)
LEFT JOIN songs USING (listener_id)
LEFT JOIN albums USING (listener_id)
WHERE listener_id IS NOT NULL
