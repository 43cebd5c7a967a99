-- uses: stats_document
SELECT * FROM stats_document
