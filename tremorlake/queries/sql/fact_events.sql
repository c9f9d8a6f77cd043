SELECT id, depth, nst, gap, dmin, rms, status,
       row_number() OVER w AS time_id, row_number() OVER w AS location_id, row_number() OVER w AS magnitude_id
FROM raw_earthquakes WINDOW w AS (ORDER BY time, id)
