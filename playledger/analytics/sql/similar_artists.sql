-- Compares by brute force, which the query itself avoids.
-- uses: heard_artists
WITH compared AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard_artists a JOIN heard_artists b USING (listener_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.audience, b.audience
)
SELECT artist_id,
    (row_number() OVER (
        PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id))::INTEGER AS rank,
    similar_artist_id, shared_listeners, similarity
FROM compared
QUALIFY rank <= 5
