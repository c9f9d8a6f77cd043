SELECT CASE grouping(month, country, region) WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'month'
            ELSE 'total' END AS level,
       coalesce(month, 'all') AS month, coalesce(country, 'all') AS country, coalesce(region, 'all') AS region,
       count(*) AS earthquakes_count
FROM located_facts GROUP BY ROLLUP (month, country, region)
