SELECT f.id, f.depth, l.latitude, l.longitude, l.country, l.region, m.mag
FROM fact_earthquakes f JOIN dim_location l ON l.id = f.location_id JOIN dim_magnitude m ON m.id = f.magnitude_id
