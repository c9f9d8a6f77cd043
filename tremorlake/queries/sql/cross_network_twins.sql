SELECT e.id AS id, o.id AS twin_id, abs(e.t - o.t) / 1e6 AS gap_s, km AS distance_km
FROM event_pairs WHERE e.net != o.net AND gap_s <= 16
QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY gap_s, o.id) = 1
