-- uses: timed_facts
WITH members AS (
    SELECT listener_id, min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM timed_facts
    GROUP BY listener_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since, cohort_size,
    count(DISTINCT listener_id) AS active_listeners,
    count(DISTINCT listener_id) / cohort_size AS retention
FROM timed_facts JOIN members USING (listener_id)
WHERE week_start IS NOT NULL
GROUP BY cohort_week, week_start, cohort_size
