-- uses: ordered_plays
SELECT track_id, count(*) AS plays, count(*) FILTER (heard < duration_ms / 2) AS skips,
    sum(heard) / sum(duration_ms) AS heard_share, skips / plays AS skip_rate
FROM (
    SELECT track_id, duration_ms,
        least(duration_ms, (epoch_us(next_ts) - epoch_us(played_ts)) // 1000) AS heard
    FROM ordered_plays
    WHERE track_id IS NOT NULL AND duration_ms > 0 AND next_ts IS DISTINCT FROM played_ts
)
GROUP BY track_id
