SELECT r.* EXCLUDE (origin, request_day, fetched_at, stray, valid), request_day AS event_date
FROM typed_rows r JOIN replayed_fetches USING (request_day)
WHERE origin = 'landed' AND scenario = 'landed onto raw' AND outcome = 'loaded' AND NOT stray
