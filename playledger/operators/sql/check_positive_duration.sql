SELECT batch_id, listener_id, played_at,
    'duration_ms' AS column_name, 'positive_duration' AS rule, duration_ms::VARCHAR AS value
FROM staged_plays
WHERE duration_ms <= 0
