-- uses: described_plays
SELECT listener_id, week_start, count(*) AS plays, count(DISTINCT artist_id) AS artists,
    count(DISTINCT artist_id) FILTER (is_new) AS new_artists,
    count(*) FILTER (is_new) AS new_artist_plays
FROM (
    SELECT *, week_start = min(week_start) OVER (PARTITION BY listener_id, artist_id) AS is_new
    FROM described_plays
    WHERE artist_id IS NOT NULL
)
GROUP BY listener_id, week_start
