-- The plays of all pages with their time, and whether they meet the data contract.
-- uses: page_items
WITH fields AS (
    SELECT page_id, listener_id, fetched_at, item_index,
        json_extract_string(item, '$.played_at') AS played_at,
        json_extract_string(item, '$.track.id') AS track_id,
        json_extract_string(item, '$.track.name') AS track_name,
        CASE WHEN json_array_length(item, '$.track.artists') > 0
            THEN json_extract_string(item, '$.track.artists[0].name')
            ELSE 'Unknown' END AS artist_name,
        CASE WHEN json_type(item, '$.track.duration_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(item, '$.track.duration_ms') AS BIGINT)
        END AS duration_ms
    FROM page_items
    WHERE is_play
), timed AS (
    SELECT *, CASE
        WHEN played_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?Z'
            AND played_at NOT LIKE '0000%' THEN TRY_CAST(played_at AS TIMESTAMP)
    END AS played_ts
    FROM fields
)
SELECT *,
    played_ts IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL
        AND artist_name IS NOT NULL AND coalesce(duration_ms > 0, false) AS is_valid
FROM timed
