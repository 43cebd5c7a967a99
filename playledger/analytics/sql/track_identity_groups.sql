-- uses: usable_responses
WITH RECURSIVE links (one, other) AS (
    SELECT track_id, json_extract_string(document, '$.id')
    FROM usable_responses
    WHERE json_type(document, '$.id') = 'VARCHAR'
    UNION
    SELECT track_id, min(track_id) OVER (PARTITION BY track_name, artist_id)
    FROM dim_tracks
    WHERE track_name <> '' AND artist_id <> ''
), both_ways (one, other) AS (
    SELECT one, other FROM links UNION SELECT other, one FROM links
), reach (track_id, reached) AS (
    SELECT track_id, track_id FROM (SELECT track_id FROM dim_tracks UNION SELECT one FROM both_ways)
    UNION
    SELECT track_id, other FROM reach JOIN both_ways ON reached = one
), members AS (
    SELECT track_id, min(reached) AS canonical_track_id FROM reach GROUP BY track_id
), played AS (
    SELECT track_id, count(*) AS plays FROM fact_listening_history GROUP BY track_id
)
SELECT track_id, canonical_track_id, count(*) OVER song AS group_size,
    coalesce(sum(plays) OVER song, 0)::BIGINT AS group_plays
FROM members LEFT JOIN played USING (track_id)
WINDOW song AS (PARTITION BY canonical_track_id)
