SELECT id, depth, time, place, region, country, mag FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude)
QUALIFY max(greatest(length(region), length(country))) OVER (PARTITION BY time::DATE) <= 50
