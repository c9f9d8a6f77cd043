WITH marked AS (
  SELECT *, coalesce(time - lag(time) OVER (PARTITION BY lat_cell, lon_cell ORDER BY time) > INTERVAL 2 HOUR, true)
              AS starts
  FROM (SELECT floor(latitude)::INT AS lat_cell, floor(longitude)::INT AS lon_cell, time, mag FROM placed_events)
)
SELECT lat_cell, lon_cell, min(time) AS first_time, max(time) AS last_time, count(*) AS earthquakes_count,
       max(mag) AS max_mag
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY lat_cell, lon_cell ORDER BY time) AS session FROM marked)
GROUP BY lat_cell, lon_cell, session HAVING count(*) >= 5
