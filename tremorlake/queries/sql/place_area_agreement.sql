SELECT area, sum(n)::BIGINT AS earthquakes_count, count(*) AS countries,
       first(country ORDER BY n DESC, country) AS usual_country, max(n) / sum(n) AS usual_share
FROM (SELECT area, country, count(*) AS n
      FROM raw_earthquakes JOIN parsed_places USING (id) JOIN nearest_place USING (latitude, longitude)
      WHERE area IS NOT NULL GROUP BY ALL)
GROUP BY area
