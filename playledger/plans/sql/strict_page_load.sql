-- uses: validate_landed_pages, loaded_facts, loaded_tracks
WITH judged AS (
    SELECT DISTINCT page_id, p.listener_id, fetched_at, verdict IN ('broken', 'rejected') AS is_bad
    FROM play_pages p JOIN validate_landed_pages USING (page_id)
), covered AS (
    SELECT 1 AS run_no, * FROM judged
    UNION ALL
    SELECT 2, * FROM judged WHERE NOT is_bad
    UNION ALL
    SELECT 3, * FROM judged WHERE fetched_at > ALL (SELECT fetched_at FROM judged WHERE is_bad)
), runs AS (
    SELECT run_no, listener_id, run_no NOT IN (SELECT run_no FROM covered WHERE is_bad) AS succeeded
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS run_no, listener_id FROM play_pages)
), held AS (
    SELECT listener_id, false AS succeeded, count(*) AS plays, count(t.track_id) AS described
    FROM fact_listening_history LEFT JOIN dim_tracks t USING (track_id)
    GROUP BY listener_id
    UNION ALL
    SELECT listener_id, true, count(*), count(t.track_id)
    FROM loaded_facts LEFT JOIN loaded_tracks t USING (track_id)
    GROUP BY listener_id
)
SELECT run_no, listener_id, succeeded, count(page_id) AS pages,
    count(*) FILTER (is_bad) AS rejected_pages,
    coalesce(plays, 0) AS plays_stored, coalesce(described, 0) AS plays_with_metadata
FROM runs
LEFT JOIN covered USING (run_no, listener_id)
LEFT JOIN held USING (listener_id, succeeded)
GROUP BY ALL
