SELECT *, (rank() OVER (ORDER BY mean_popularity) - 1) / count(*) OVER () AS mainstream_share
FROM (
    SELECT listener_id, count(*) AS rated_plays,
        sum(popularity)::DOUBLE / count(*) AS mean_popularity,
        median(popularity::DOUBLE) AS median_popularity
    FROM fact_listening_history JOIN dim_tracks USING (track_id)
    WHERE popularity IS NOT NULL
    GROUP BY listener_id
)
