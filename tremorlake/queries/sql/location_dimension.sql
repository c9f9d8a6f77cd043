SELECT row_number() OVER (ORDER BY time, r.id) AS id, latitude, longitude, place, region, country
FROM raw_earthquakes r JOIN nearest_place USING (latitude, longitude)
