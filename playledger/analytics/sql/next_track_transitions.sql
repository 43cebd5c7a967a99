-- uses: ordered_plays
SELECT track_id,
    (row_number() OVER (
        PARTITION BY track_id ORDER BY count(*) DESC, next_track_id))::INTEGER AS rank,
    next_track_id, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS share
FROM ordered_plays
WHERE next_ts <= played_ts + INTERVAL 30 MINUTE
    AND track_id IS NOT NULL AND next_track_id IS NOT NULL
GROUP BY track_id, next_track_id
QUALIFY rank <= 5
