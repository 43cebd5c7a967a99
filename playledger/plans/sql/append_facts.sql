-- uses: timed_facts, new_staged_facts
SELECT * EXCLUDE (week_start) FROM timed_facts
UNION ALL
SELECT *, played_ts::DATE FROM new_staged_facts
