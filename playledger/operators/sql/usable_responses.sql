-- Documents with all required keys, as dimension rows, numbered per track from both ends.
-- uses: track_documents
SELECT track_id,
    json_extract_string(document, '$.name') AS track_name,
    json_extract_string(document, '$.artists[0].name') AS artist_name,
    json_extract_string(document, '$.artists[0].id') AS artist_id,
    json_extract_string(document, '$.album.name') AS album_name,
    CASE WHEN NOT json_exists(document, '$.popularity') THEN 0
        WHEN json_type(document, '$.popularity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(document, '$.popularity') AS INTEGER)
    END AS popularity,
    response_id, fetched_at, document,
    row_number() OVER (PARTITION BY track_id ORDER BY fetched_at, response_id) AS place,
    row_number() OVER (PARTITION BY track_id ORDER BY fetched_at DESC, response_id DESC) AS age
FROM track_documents
WHERE json_exists(document, '$.name') AND json_exists(document, '$.album.name')
    AND json_exists(document, '$.artists[0].id') AND json_exists(document, '$.artists[0].name')
