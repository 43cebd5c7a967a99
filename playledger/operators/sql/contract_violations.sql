-- uses: checked_staged_plays, check_not_null, check_timestamp_format, check_positive_duration
SELECT * FROM check_not_null
UNION ALL SELECT * FROM check_timestamp_format
UNION ALL SELECT * FROM check_positive_duration
UNION ALL
SELECT batch_id, listener_id, played_at, 'played_at', 'timestamp_readable', played_at
FROM checked_staged_plays
WHERE played_ts IS NULL AND regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T.*Z')
