-- uses: timed_facts
SELECT * EXCLUDE (week_start)
FROM timed_facts
WHERE played_ts >= TIMESTAMP '2025-01-05' - INTERVAL 7 DAY
