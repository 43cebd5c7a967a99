-- uses: described_plays
WITH entries AS (
    SELECT listener_id, week_start, unnest(['artists', 'tracks', 'albums']) AS chart,
        unnest([NULL, track_name, album_name]) AS title, artist_name
    FROM described_plays
)
SELECT listener_id, week_start, chart,
    (row_number() OVER (
        PARTITION BY listener_id, week_start, chart
        ORDER BY plays DESC, title NULLS LAST, artist_name NULLS LAST
    ))::INTEGER AS rank,
    title, artist_name, plays
FROM (SELECT *, count(*) AS plays FROM entries GROUP BY ALL)
QUALIFY rank <= 5
