SELECT date_trunc('hour', time) AS hour_start, country, count(*) AS earthquakes_count, max(mag) AS max_mag
FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude) GROUP BY ALL
