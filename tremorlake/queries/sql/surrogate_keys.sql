SELECT id, last_time + row_number() OVER w AS time_id, last_location + row_number() OVER w AS location_id,
       last_magnitude + row_number() OVER w AS magnitude_id
FROM raw_earthquakes, last_keys WHERE time::DATE NOT IN (SELECT time::DATE FROM dim_time)
WINDOW w AS (ORDER BY time, id)
