SELECT request_day::VARCHAR AS date, country, count(*) AS earthquakes_count
FROM (SELECT request_day, country
      FROM typed_rows JOIN replayed_fetches USING (request_day) JOIN nearest_place USING (latitude, longitude)
      WHERE origin = 'landed' AND scenario = 'landed onto empty' AND outcome = 'loaded' AND NOT stray
      QUALIFY max(greatest(length(region), length(country))) OVER (PARTITION BY request_day) <= 50)
GROUP BY ALL
