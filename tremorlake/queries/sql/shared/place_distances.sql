SELECT id, mag, place_id,
       2 * 6371 * asin(least(1, sqrt(
         sin(radians(latitude - lat) / 2) ^ 2
         + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(longitude - lon) / 2) ^ 2
       ))) AS km
FROM placed_events, gazetteer
