SELECT id, event_date::VARCHAR AS date, region, count(*) OVER (PARTITION BY event_date, region) AS earthquakes_count
FROM located_facts
