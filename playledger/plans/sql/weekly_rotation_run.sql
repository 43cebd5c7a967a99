-- uses: loaded_facts, load_and_publish
WITH placed AS (
    SELECT listener_id,
        count(*) FILTER (NOT added AND played_ts < TIMESTAMP '2024-12-30') AS archived_plays,
        count(*) - archived_plays AS live_plays,
        epoch_ms(date_trunc('millisecond', max(played_ts) FILTER (NOT added))) AS cursor_before_ms,
        epoch_ms(date_trunc('millisecond', max(played_ts))) AS cursor_ms
    FROM loaded_facts
    GROUP BY listener_id
)
SELECT listener_id, archived_plays, live_plays, plays_added, cursor_before_ms, cursor_ms,
    total_listening_time, top_artists_weekly
FROM placed JOIN load_and_publish USING (listener_id)
