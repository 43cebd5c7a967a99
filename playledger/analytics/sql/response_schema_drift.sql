-- uses: track_documents
WITH dated AS (
    SELECT *, fetched_at::DATE AS fetch_date, count(*) OVER (PARTITION BY fetched_at::DATE) AS total
    FROM track_documents
), fields AS (
    SELECT fetch_date, total, e.key AS field,
        CASE WHEN e.type = 'VARCHAR' THEN 'string'
            WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(e.type) END AS json_type
    FROM dated, json_each(document) e
    QUALIFY row_number() OVER (PARTITION BY response_id, e.key ORDER BY e.id) = 1
)
SELECT fetch_date, field, json_type, count(*) AS responses, count(*) / max(total) AS share
FROM fields
GROUP BY fetch_date, field, json_type
