SELECT id, o.id AS mainshock_id, delay AS delay_hours, km AS distance_km
FROM placed_events
LEFT JOIN (FROM event_pairs WHERE o.mag >= 5 AND o.mag > e.mag AND delay > 0 AND km <= 50) ON e.id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY o.mag DESC, o.t, o.id) = 1
