-- uses: usable_responses
WITH described AS (
    SELECT track_id, fetched_at, place,
        struct_pack(track_name, artist_name, artist_id, album_name, popularity) AS metadata
    FROM usable_responses
), marked AS (
    SELECT *, metadata IS DISTINCT FROM lag(metadata) OVER by_place AS opens
    FROM described
    WINDOW by_place AS (PARTITION BY track_id ORDER BY place)
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY track_id ORDER BY place))::INTEGER AS version
    FROM marked
), versions AS (
    SELECT track_id, version, metadata, min(fetched_at) AS valid_from, count(*) AS responses
    FROM numbered
    GROUP BY ALL
)
SELECT track_id, version, metadata.*, valid_from,
    lead(valid_from) OVER (PARTITION BY track_id ORDER BY version) AS valid_to, responses
FROM versions
