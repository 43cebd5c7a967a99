-- uses: timed_facts
SELECT listener_id,
    (row_number() OVER (
        PARTITION BY listener_id ORDER BY played_ts DESC, track_id NULLS LAST, played_at
    ))::INTEGER AS rank,
    played_at, played_ts, track_id, duration_ms
FROM timed_facts
WHERE played_ts IS NOT NULL
QUALIFY rank <= 50
