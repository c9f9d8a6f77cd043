WITH versions AS (
  SELECT *, min(fetched_at) OVER (PARTITION BY id, updated) AS first_fetched_at FROM typed_feed WHERE valid
  QUALIFY row_number() OVER (PARTITION BY id, updated ORDER BY mag DESC, time DESC, status DESC) = 1
)
SELECT id, (row_number() OVER w)::INT AS version, updated AS valid_from, lead(updated) OVER w AS valid_to,
       first_fetched_at, time, mag, status, mag - lag(mag) OVER w AS mag_change
FROM versions WINDOW w AS (PARTITION BY id ORDER BY updated)
