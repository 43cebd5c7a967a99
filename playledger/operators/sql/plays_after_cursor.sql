-- uses: checked_staged_plays, cursors
SELECT s.* EXCLUDE (played_ts, is_valid), cursor_ms
FROM checked_staged_plays s LEFT JOIN cursors USING (listener_id)
WHERE cursor_ms IS NULL OR epoch_ms(date_trunc('millisecond', played_ts)) > cursor_ms
