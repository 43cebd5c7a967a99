-- The fact table after an incremental load.
-- uses: timed_facts, accepted_plays
SELECT listener_id, played_at, track_id, duration_ms, played_ts, false AS added FROM timed_facts
UNION ALL
SELECT listener_id, played_at, track_id, duration_ms, played_ts, true
FROM accepted_plays
WHERE is_new AND place = 1
