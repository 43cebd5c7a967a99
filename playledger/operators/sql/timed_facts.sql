-- Stored facts with their time, UTC date and ISO week; these are null if played_at is unreadable.
SELECT *, played_ts::DATE AS play_date, date_trunc('week', played_ts)::DATE AS week_start
FROM (
    SELECT *, CASE
        WHEN played_at SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,9})?Z'
            AND played_at NOT LIKE '0000%' THEN TRY_CAST(played_at AS TIMESTAMP)
    END AS played_ts
    FROM fact_listening_history
)
