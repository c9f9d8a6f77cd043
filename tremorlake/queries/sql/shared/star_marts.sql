SELECT 'all_count' AS mart, t.time::DATE::VARCHAR AS date, 'all' AS name, count(*) AS earthquakes_count
FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id GROUP BY ALL
UNION ALL SELECT 'country_count', event_date::VARCHAR, country, count(*) FROM located_facts GROUP BY ALL
UNION ALL SELECT 'region_count', event_date::VARCHAR, region, count(*) FROM located_facts GROUP BY event_date, region
          QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, region) = 1
