SELECT id, place_id, region, country, distance_deg FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude)
