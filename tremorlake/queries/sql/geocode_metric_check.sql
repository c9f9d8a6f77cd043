SELECT id, region, country, coalesce(admin1, 'unknown') AS nearest_region, coalesce(cc, 'unknown') AS nearest_country,
       truly.km AS nearest_km
FROM (SELECT id, min({'rounded': round(km, 8), 'place_id': place_id, 'km': km}) AS truly
      FROM place_distances GROUP BY id)
JOIN gazetteer g ON g.place_id = truly.place_id
JOIN raw_earthquakes USING (id) JOIN nearest_place USING (latitude, longitude)
WHERE region != nearest_region OR country != nearest_country
