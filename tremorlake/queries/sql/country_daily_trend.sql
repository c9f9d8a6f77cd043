SELECT country, event_date, count(id) AS earthquakes_count, avg(count(id)) OVER (w ROWS 6 PRECEDING) AS avg_7d,
       (sum(count(id)) OVER w)::BIGINT AS running_total
FROM (SELECT DISTINCT country FROM located_facts)
CROSS JOIN (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
            FROM located_facts)
LEFT JOIN located_facts USING (country, event_date)
GROUP BY country, event_date WINDOW w AS (PARTITION BY country ORDER BY event_date)
