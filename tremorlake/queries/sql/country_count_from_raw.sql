SELECT time::DATE::VARCHAR AS date, country, count(*) AS earthquakes_count
FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude) GROUP BY ALL
