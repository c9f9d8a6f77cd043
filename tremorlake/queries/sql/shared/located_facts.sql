SELECT f.id, t.time, t.time::DATE AS event_date, strftime(t.time, '%Y-%m') AS month, l.country, l.region
FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id JOIN dim_location l ON l.id = f.location_id
