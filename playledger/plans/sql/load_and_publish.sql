-- uses: loaded_facts, loaded_tracks
WITH totals AS (
    SELECT listener_id, count(*) FILTER (added) AS plays_added,
        coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
    FROM loaded_facts
    GROUP BY listener_id
), charted AS (
    SELECT * FROM loaded_facts JOIN loaded_tracks USING (track_id)
    WHERE played_ts >= TIMESTAMP '2025-01-05' - INTERVAL 7 DAY
), artists AS (
    SELECT listener_id, list(struct_pack(artist_name, plays)
        ORDER BY plays DESC, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, artist_name, count(*) AS plays
        FROM charted
        GROUP BY ALL
    )
    GROUP BY listener_id
), songs AS (
    SELECT listener_id, list(struct_pack(track_name, artist_name, plays)
        ORDER BY plays DESC, track_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, track_name, artist_name, count(*) AS plays
        FROM charted
        GROUP BY ALL
    )
    GROUP BY listener_id
), albums AS (
    SELECT listener_id, list(struct_pack(album_name, artist_name, plays)
        ORDER BY plays DESC, album_name NULLS LAST, artist_name NULLS LAST)[:5] AS entries
    FROM (
        SELECT listener_id, album_name, artist_name, count(*) AS plays
        FROM charted
        GROUP BY ALL
    )
    GROUP BY listener_id
)
SELECT listener_id, plays_added, '2025-01-05T00:00:00.000000' AS last_updated,
    format('{}h {}m', floor(total_ms / 3600000)::BIGINT,
        (total_ms % 3600000 + 3600000) % 3600000 // 60000) AS total_listening_time,
    coalesce(artists.entries, []) AS top_artists_weekly,
    coalesce(songs.entries, []) AS top_tracks_weekly,
    coalesce(albums.entries, []) AS top_albums_weekly
FROM totals
LEFT JOIN artists USING (listener_id)
LEFT JOIN songs USING (listener_id)
LEFT JOIN albums USING (listener_id)
