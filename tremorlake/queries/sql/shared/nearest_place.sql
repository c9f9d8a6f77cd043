-- The nearest place of every position in any table.
WITH positions AS (
  SELECT latitude, longitude FROM raw_earthquakes UNION SELECT latitude, longitude FROM dim_location
  UNION SELECT latitude, longitude FROM typed_rows WHERE valid
), pairs AS NOT MATERIALIZED (
  SELECT *, (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon) AS squared
  FROM positions, gazetteer
), closest AS (SELECT latitude, longitude, min(squared) AS squared FROM pairs GROUP BY ALL)
SELECT latitude, longitude, place_id, coalesce(admin1, 'unknown') AS region, coalesce(cc, 'unknown') AS country,
       sqrt(squared) AS distance_deg
FROM positions
LEFT JOIN (SELECT * FROM closest, gazetteer
           WHERE (latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon) = squared)
  USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY place_id) = 1
