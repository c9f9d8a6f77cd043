SELECT country, region, count(*) AS earthquakes_count, avg(gap) AS mean_gap_s, median(gap) AS median_gap_s,
       max(gap) AS max_gap_s
FROM (SELECT *, (epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY country, region ORDER BY time)) / 1e6 AS gap
      FROM located_facts)
GROUP BY ALL
