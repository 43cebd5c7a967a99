-- uses: checked_staged_plays
SELECT * EXCLUDE (played_ts, is_valid)
FROM checked_staged_plays
QUALIFY bool_and(is_valid) OVER (PARTITION BY batch_id)
