-- uses: ordered_plays
SELECT listener_id, week_start, count(*) AS plays, sum(listed)::BIGINT AS listed_ms,
    sum(heard)::BIGINT AS heard_ms, count(*) FILTER (heard < listed) AS cut_short
FROM (
    SELECT listener_id, week_start, greatest(coalesce(duration_ms, 0), 0) AS listed,
        least(listed, (epoch_us(next_ts) - epoch_us(played_ts)) // 1000) AS heard
    FROM ordered_plays
)
GROUP BY listener_id, week_start
