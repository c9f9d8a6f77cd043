WITH kept AS (
  SELECT f.id, depth, time, time::DATE AS event_date, place, country, mag, time_id, location_id, magnitude_id,
         f.id > min(f.id) OVER (PARTITION BY time_id) AS new_time,
         f.id > min(f.id) OVER (PARTITION BY location_id) AS new_location,
         f.id > min(f.id) OVER (PARTITION BY magnitude_id) AS new_magnitude
  FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id JOIN dim_location l ON l.id = f.location_id
  JOIN dim_magnitude m ON m.id = f.magnitude_id
), numbered AS (
  SELECT *, (count_if(new_time OR new_location OR new_magnitude) OVER (ORDER BY id))::BIGINT AS number FROM kept
)
SELECT id, depth, time, event_date, place, country, mag,
       if(new_time, last_time + number, time_id) AS time_id,
       if(new_location, last_location + number, location_id) AS location_id,
       if(new_magnitude, last_magnitude + number, magnitude_id) AS magnitude_id,
       new_time::INT + new_location::INT + new_magnitude::INT AS copied_rows
FROM numbered, last_keys
