-- uses: timed_facts
WITH active AS (
    SELECT listener_id, play_date,
        lag(play_date) OVER (PARTITION BY listener_id ORDER BY play_date) AS previous_date
    FROM (SELECT DISTINCT listener_id, play_date FROM timed_facts WHERE play_date IS NOT NULL)
), runs AS (
    SELECT listener_id, play_date,
        max(play_date) FILTER (previous_date IS DISTINCT FROM play_date - 1)
            OVER (PARTITION BY listener_id ORDER BY play_date) AS began,
        play_date - began + 1 AS run_days
    FROM active
)
SELECT listener_id, count(*) AS active_days, count(DISTINCT began) AS streaks,
    max(run_days) AS longest_days, first(began ORDER BY run_days DESC, began) AS longest_start,
    max(play_date) AS last_date, arg_max(run_days, play_date) AS latest_days
FROM runs
GROUP BY listener_id
