SELECT *,
    format('{}h {}m', floor(total_ms / 3600000)::BIGINT,
        (total_ms % 3600000 + 3600000) % 3600000 // 60000) AS total_listening_time
FROM (
    SELECT listener_id, coalesce(sum(duration_ms), 0)::BIGINT AS total_ms
    FROM fact_listening_history
    GROUP BY ROLLUP (listener_id)
)
