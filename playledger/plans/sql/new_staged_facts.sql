-- The facts that the accepted staged batches add.
-- uses: checked_staged_plays
SELECT listener_id, played_at, track_id, duration_ms, played_ts
FROM checked_staged_plays ANTI JOIN fact_listening_history USING (listener_id, played_at)
WHERE batch_id NOT IN (SELECT batch_id FROM checked_staged_plays WHERE NOT is_valid)
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at ORDER BY received_at, batch_id, track_id, duration_ms) = 1
