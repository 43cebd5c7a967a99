-- uses: parsed_pages, validate_landed_pages
WITH polls AS (
    SELECT v.*, p.fetched_at, verdict IN ('empty', 'passed') AS accepted
    FROM validate_landed_pages v JOIN parsed_pages p USING (page_id)
), marked AS (
    SELECT *, max(fetched_at) FILTER (accepted) OVER (PARTITION BY listener_id) AS last_accepted_at,
        bool_or(accepted) OVER (
            PARTITION BY listener_id ORDER BY fetched_at DESC, page_id DESC
        ) AS recovered
    FROM polls
)
SELECT listener_id, last_accepted_at, min(fetched_at) AS stalled_since,
    count(*) AS refused_pages, sum(plays - invalid_plays)::BIGINT AS held_plays
FROM marked
WHERE NOT recovered
GROUP BY listener_id, last_accepted_at
