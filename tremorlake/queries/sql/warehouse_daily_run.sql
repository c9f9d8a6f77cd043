-- Stated for a day that the star does not have yet.
WITH landed AS (
  SELECT * FROM typed_latest WHERE request_day = '2026-03-10' AND NOT stray
), stored AS (
  SELECT * FROM raw_earthquakes WHERE time::DATE = '2026-03-10'
), appended AS (
  SELECT * FROM landed WHERE NOT EXISTS (FROM stored)
  QUALIFY bool_and(valid AND id NOT IN (SELECT id FROM raw_earthquakes)) OVER ()
          AND count(DISTINCT id) OVER () = count(*) OVER ()
), events AS (
  SELECT * FROM (FROM stored UNION ALL BY NAME FROM appended) JOIN nearest_place USING (latitude, longitude)
  QUALIFY bool_and(length(region) <= 50 AND length(country) <= 50 AND id NOT IN (SELECT id FROM fact_earthquakes))
          OVER ()
), first_run AS (
  SELECT 'landing' AS target, count(*) AS n FROM landed
  UNION ALL SELECT 'raw_earthquakes', count(*) FROM appended
  UNION ALL SELECT unnest(['dim_time', 'dim_location', 'dim_magnitude', 'fact_earthquakes']), count(*) FROM events
  UNION ALL SELECT unnest(['all_count', 'region_count']), least(count(*), 1) FROM events
  UNION ALL SELECT 'country_count', count(DISTINCT country) FROM events
)
SELECT 1 AS run, target, n AS rows_written FROM first_run
UNION ALL SELECT 2, target, if(target = 'landing', n, 0) FROM first_run
