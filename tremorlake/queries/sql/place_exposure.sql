SELECT place_id, count(id) AS earthquakes_count, max(mag) AS max_mag, min(km) AS nearest_km
FROM gazetteer LEFT JOIN (FROM place_distances WHERE mag >= 4 AND km <= 100) USING (place_id) GROUP BY place_id
