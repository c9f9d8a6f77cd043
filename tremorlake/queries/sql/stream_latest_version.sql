SELECT id, updated, time, mag, status, count(*) OVER (PARTITION BY id) AS deliveries,
       min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at
FROM typed_feed WHERE valid
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, mag DESC, time DESC, status DESC) = 1
