SELECT time::DATE::VARCHAR AS date, country, count(*) AS earthquakes_count, restated
FROM (SELECT * FROM restated_raw JOIN nearest_place USING (latitude, longitude)
      QUALIFY max(greatest(length(region), length(country))) OVER (PARTITION BY time::DATE) <= 50)
GROUP BY ALL
