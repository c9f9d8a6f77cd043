SELECT month, country, region, count(*) AS earthquakes_count,
       (rank() OVER (PARTITION BY month ORDER BY count(*) DESC))::INT AS region_rank
FROM located_facts GROUP BY month, country, region QUALIFY region_rank <= 10
