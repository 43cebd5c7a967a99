-- uses: described_plays
WITH covered AS (
    SELECT listener_id, play_date + unnest([1, 2, 3, 4, 5, 6, 7]) AS chart_date, artist_name
    FROM described_plays
)
SELECT listener_id, chart_date,
    (row_number() OVER (
        PARTITION BY listener_id, chart_date ORDER BY plays DESC, artist_name NULLS LAST
    ))::INTEGER AS rank,
    artist_name, plays
FROM (SELECT *, count(*) AS plays FROM covered GROUP BY ALL)
QUALIFY rank <= 5
