WITH used AS (
  SELECT id, unnest(['dim_time', 'dim_location', 'dim_magnitude']) AS dimension,
         unnest([time_id, location_id, magnitude_id]) AS key_value
  FROM fact_earthquakes
), stored AS (
  SELECT 'dim_time' AS dimension, id AS key_value FROM dim_time
  UNION ALL SELECT 'dim_location', id FROM dim_location UNION ALL SELECT 'dim_magnitude', id FROM dim_magnitude
)
SELECT dimension, key_value,
       CASE WHEN count(stored.key_value) = 0 THEN 'missing' WHEN count(id) = 0 THEN 'unused'
            WHEN count(id) > 1 THEN 'shared' END AS problem,
       count(id) AS facts, min(id) AS first_fact_id
FROM used FULL JOIN stored USING (dimension, key_value) GROUP BY dimension, key_value HAVING problem IS NOT NULL
