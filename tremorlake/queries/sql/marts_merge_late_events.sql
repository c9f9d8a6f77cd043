SELECT event_date::VARCHAR AS date, country, count(*) AS earthquakes_count, count(*) FILTER (late) AS late_count
FROM (SELECT event_date, country, false AS late FROM located_facts
      UNION ALL
      SELECT time::DATE, country, true FROM raw_earthquakes JOIN nearest_place USING (latitude, longitude)
      WHERE time::DATE IN (SELECT time::DATE FROM dim_time) AND id NOT IN (SELECT id FROM fact_earthquakes))
GROUP BY ALL
