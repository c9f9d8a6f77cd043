SELECT cell_deg, floor(latitude / cell_deg)::INT AS lat_cell, floor(longitude / cell_deg)::INT AS lon_cell,
       count(*) AS earthquakes_count, max(mag) AS max_mag, sum(pow(10, 1.5 * mag + 4.8)) AS energy_joules
FROM measured_facts, (SELECT unnest([8, 2, 0.5])::DOUBLE AS cell_deg)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
