-- uses: described_plays
WITH ranked AS (
    SELECT listener_id, week_start,
        (row_number() OVER (
            PARTITION BY listener_id, week_start ORDER BY count(*) DESC, artist_name NULLS LAST
        ))::INTEGER AS rank,
        artist_name, count(*) AS plays
    FROM described_plays
    GROUP BY listener_id, week_start, artist_name
)
SELECT r.*, prior.rank AS previous_rank, coalesce(prior.plays, 0) AS previous_plays,
    count(*) OVER (PARTITION BY r.listener_id, r.artist_name ORDER BY r.week_start) AS weeks_in_top
FROM ranked r
LEFT JOIN ranked prior ON prior.listener_id = r.listener_id AND prior.week_start = r.week_start - 7
    AND prior.artist_name IS NOT DISTINCT FROM r.artist_name
WHERE r.rank <= 5
