SELECT date, max(earthquakes_count) FILTER (mart = 'all_count') AS earthquakes_count,
       count(*) FILTER (mart = 'country_count') AS country_rows,
       coalesce(sum(earthquakes_count) FILTER (mart = 'country_count'), 0)::BIGINT AS country_total,
       max(name) FILTER (mart = 'region_count') AS region,
       max(earthquakes_count) FILTER (mart = 'region_count') AS region_events
FROM star_marts GROUP BY date
