SELECT request_day, id, copies, count(*) OVER (PARTITION BY id) - 1 AS other_days, time::DATE AS loaded_day
FROM (SELECT request_day, id, count(*) AS copies FROM typed_latest WHERE NOT stray AND id IS NOT NULL GROUP BY ALL)
LEFT JOIN raw_earthquakes USING (id)
QUALIFY copies > 1 OR other_days > 0 OR loaded_day IS NOT NULL
