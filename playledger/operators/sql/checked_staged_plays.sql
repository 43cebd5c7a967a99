-- Staged plays with their time, and whether they meet the data contract.
SELECT *,
    played_ts IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL
        AND artist_name IS NOT NULL AND coalesce(duration_ms > 0, false) AS is_valid
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at), CASE
        WHEN played_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?Z'
            AND played_at NOT LIKE '0000%' THEN TRY_CAST(played_at AS TIMESTAMP)
    END AS played_ts
    FROM staged_plays
)
