-- uses: cursors
SELECT listener_id, cursor_ms
FROM cursors FULL JOIN (SELECT DISTINCT listener_id FROM staged_plays) USING (listener_id)
