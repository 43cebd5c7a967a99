-- uses: timed_facts
SELECT * EXCLUDE (week_start),
    isoyear(play_date)::INTEGER AS iso_year, week(play_date)::INTEGER AS iso_week
FROM timed_facts
WHERE week_start = date_trunc('week', DATE '2025-01-05')
