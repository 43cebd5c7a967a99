-- uses: usable_responses
SELECT make_timestamp(epoch_us(r.fetched_at))::DATE AS fetch_date, count(*) AS attempts,
    count(*) FILTER (http_status = 404) AS not_found,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status NOT IN (200, 404, 429)) AS failed,
    count(u.place) AS found,
    count(*) FILTER (http_status = 200 AND u.place IS NULL) AS unusable
FROM track_responses r LEFT JOIN usable_responses u USING (response_id)
GROUP BY fetch_date
