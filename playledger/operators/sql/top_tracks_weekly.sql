-- uses: enrich_plays
SELECT (row_number() OVER (
    ORDER BY plays DESC, track_name NULLS LAST, artist_name NULLS LAST))::INTEGER AS rank, *
FROM (SELECT track_name, artist_name, count(*) AS plays FROM enrich_plays GROUP BY ALL)
QUALIFY rank <= 5
