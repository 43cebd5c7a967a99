-- uses: timed_facts
SELECT 'fact_listening_history' AS table_name, play_date, count(*) AS row_count,
    min(played_ts) AS first_ts, max(played_ts) AS last_ts
FROM timed_facts
GROUP BY play_date
UNION ALL
SELECT 'dim_tracks', NULL, count(*), NULL, NULL FROM dim_tracks
