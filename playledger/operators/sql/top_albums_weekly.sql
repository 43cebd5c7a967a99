-- uses: enrich_plays
SELECT (row_number() OVER (
    ORDER BY plays DESC, album_name NULLS LAST, artist_name NULLS LAST))::INTEGER AS rank, *
FROM (SELECT album_name, artist_name, count(*) AS plays FROM enrich_plays GROUP BY ALL)
QUALIFY rank <= 5
