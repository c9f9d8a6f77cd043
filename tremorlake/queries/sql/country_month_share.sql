WITH counts AS (SELECT date_trunc('month', event_date) AS start, country, count(*) AS n FROM located_facts GROUP BY ALL)
SELECT strftime(c.start, '%Y-%m') AS month, c.country, c.n AS earthquakes_count,
       c.n / sum(c.n) OVER (PARTITION BY c.start) AS share, coalesce(p.n, 0) AS previous_count,
       (c.n - p.n) / p.n AS growth
FROM counts c LEFT JOIN counts p ON p.country = c.country AND p.start = c.start - INTERVAL 1 MONTH
