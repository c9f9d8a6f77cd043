SELECT time::DATE::VARCHAR AS date, count(DISTINCT id) AS earthquakes_count
FROM typed_feed WHERE id IS NOT NULL AND time IS NOT NULL GROUP BY ALL
