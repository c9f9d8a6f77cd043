SELECT * FROM typed_feed QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_day)
