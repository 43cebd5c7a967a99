SELECT page_id, listener_id, fetched AS fetched_at, fetched::DATE AS fetch_date, body
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(fetched_at)) AS fetched FROM play_pages)
