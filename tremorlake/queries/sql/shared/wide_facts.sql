SELECT f.* EXCLUDE (time_id, location_id, magnitude_id), t.* EXCLUDE (id), l.* EXCLUDE (id), m.* EXCLUDE (id)
FROM fact_earthquakes f JOIN dim_time t ON t.id = f.time_id JOIN dim_location l ON l.id = f.location_id
JOIN dim_magnitude m ON m.id = f.magnitude_id
