WITH accepted AS (
  SELECT * FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude)
  WHERE time::DATE NOT IN (SELECT time::DATE FROM dim_time)
  QUALIFY bool_and(length(region) <= 50 AND length(country) <= 50 AND id NOT IN (SELECT id FROM fact_earthquakes))
          OVER (PARTITION BY time::DATE)
)
SELECT id, depth, nst, gap, dmin, rms, status, time, year(time)::INT AS year, month(time)::INT AS month,
       hour(time)::INT AS hour, minute(time)::INT AS minute, second(time)::INT AS second,
       (microsecond(time) % 1000000)::INT AS microsecond, dayname(time) AS day_of_week, latitude, longitude, place,
       region, country, mag, mag_type, mag_error, mag_source, last_time + row_number() OVER w AS time_id,
       last_location + row_number() OVER w AS location_id, last_magnitude + row_number() OVER w AS magnitude_id
FROM accepted, last_keys WINDOW w AS (ORDER BY time, id)
