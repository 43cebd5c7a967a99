-- Each stored listener's newest time, and the same in epoch milliseconds, rounded down.
-- uses: timed_facts
SELECT listener_id, max(played_ts) AS newest_ts, count(*) AS stored_plays,
    epoch_ms(date_trunc('millisecond', max(played_ts))) AS cursor_ms
FROM timed_facts
GROUP BY listener_id
