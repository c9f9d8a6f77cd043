SELECT id, place_rank::INT AS place_rank, place_id, name, km AS distance_km
FROM (SELECT id, generate_subscripts(nearest, 1) AS place_rank, unnest(nearest, recursive := true)
      FROM (SELECT id, min({'rounded': round(km, 8), 'place_id': place_id, 'km': km}, 3) AS nearest
            FROM place_distances GROUP BY id))
JOIN gazetteer USING (place_id)
