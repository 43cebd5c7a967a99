SELECT batch_id, listener_id, played_at,
    'played_at' AS column_name, 'timestamp_format' AS rule, played_at AS value
FROM staged_plays
WHERE NOT regexp_full_match(played_at, '\d{4}-\d{2}-\d{2}T.*Z')
