WITH facts AS (SELECT f.*, t.time::DATE AS day FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id)
SELECT 'quake_feed' AS table_name, request_day AS event_date, count(*) AS row_count FROM quake_feed GROUP BY ALL
UNION ALL SELECT 'raw_earthquakes', time::DATE, count(*) FROM raw_earthquakes GROUP BY ALL
UNION ALL SELECT 'dim_time', time::DATE, count(*) FROM dim_time GROUP BY ALL
UNION ALL SELECT 'fact_earthquakes', day, count(*) FROM facts GROUP BY ALL
UNION ALL SELECT 'dim_location', day, count(DISTINCT d.id) FROM facts JOIN dim_location d ON d.id = location_id
          GROUP BY ALL
UNION ALL SELECT 'dim_magnitude', day, count(DISTINCT d.id) FROM facts JOIN dim_magnitude d ON d.id = magnitude_id
          GROUP BY ALL
