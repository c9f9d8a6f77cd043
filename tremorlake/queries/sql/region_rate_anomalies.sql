WITH counts AS (SELECT country, region, event_date, count(*) AS n FROM located_facts GROUP BY ALL)
SELECT c.country, c.region, c.event_date, c.n AS earthquakes_count, avg(coalesce(b.n, 0)) AS baseline_mean,
       stddev_pop(coalesce(b.n, 0)) AS baseline_sd
FROM counts c CROSS JOIN generate_series(1, 28) ages(age)
LEFT JOIN counts b ON b.country = c.country AND b.region = c.region AND b.event_date = c.event_date - age::INT
WHERE c.n >= 5 AND c.event_date >= (SELECT min(event_date) + 28 FROM counts)
GROUP BY c.country, c.region, c.event_date, c.n HAVING c.n > baseline_mean + 3 * baseline_sd + 1e-9
