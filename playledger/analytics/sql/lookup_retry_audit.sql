WITH attempts AS (
    SELECT track_id, response_id, epoch_us(fetched_at) AS fetched_us, http_status,
        lag(http_status) OVER in_order IN (200, 404)
            OR fetched_us - lag(fetched_us) OVER in_order > 300_000_000 AS starts_anew,
        lead(fetched_us) OVER in_order - fetched_us AS until_next_us,
        CASE WHEN regexp_full_match(retry_after, '[0-9]{1,9}')
            THEN retry_after::BIGINT END AS asked_s
    FROM track_responses LEFT JOIN retry_headers USING (response_id)
    WINDOW in_order AS (PARTITION BY track_id ORDER BY fetched_at, response_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (starts_anew) OVER (PARTITION BY track_id) AS lookups,
        1 + count(*) FILTER (starts_anew) OVER (
            PARTITION BY track_id ORDER BY fetched_us, response_id
        ) AS lookup_no
    FROM attempts
)
SELECT track_id, lookup_no, make_timestamp(min(fetched_us)) AS first_attempt_at,
    count(*) AS attempts, count(*) FILTER (http_status = 429) AS rate_limited,
    (max(fetched_us) - min(fetched_us)) // 1000 AS waited_ms,
    CASE WHEN bool_or(http_status = 200) THEN 'found'
        WHEN bool_or(http_status = 404) THEN 'not_found'
        WHEN lookup_no < lookups
            OR (SELECT max(fetched_us) FROM attempts) - max(fetched_us) > 300_000_000 THEN 'gave_up'
        ELSE 'unanswered' END AS outcome,
    max(asked_s) AS longest_asked_s,
    count(*) FILTER (until_next_us < 1_000_000 * asked_s) AS waits_ignored
FROM numbered
GROUP BY track_id, lookup_no, lookups
HAVING bool_or(http_status NOT IN (200, 404))
