-- Successful lookups whose body is one JSON object.
SELECT response_id, track_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at, document
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM track_responses)
WHERE http_status = 200 AND json_type(document) = 'OBJECT'
