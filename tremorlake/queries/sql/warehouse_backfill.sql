WITH events AS (
  SELECT request_day::VARCHAR AS date, country, region
  FROM typed_latest JOIN replayed_fetches USING (request_day) JOIN nearest_place USING (latitude, longitude)
  WHERE scenario = 'latest fetches onto empty' AND outcome = 'loaded' AND NOT stray
  QUALIFY max(greatest(length(region), length(country))) OVER (PARTITION BY request_day) <= 50
)
SELECT 'all_count' AS mart, date, 'all' AS name, count(*) AS earthquakes_count FROM events GROUP BY ALL
UNION ALL SELECT 'country_count', date, country, count(*) FROM events GROUP BY ALL
UNION ALL SELECT 'region_count', date, region, count(*) FROM events GROUP BY date, region
          QUALIFY row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, region) = 1
