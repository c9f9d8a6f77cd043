SELECT r.* EXCLUDE (request_day, fetched_at, stray, valid), request_day AS event_date, fetched_at
FROM typed_feed r JOIN replayed_fetches USING (request_day, fetched_at)
WHERE scenario = 'all fetches onto raw' AND outcome = 'loaded' AND NOT stray
