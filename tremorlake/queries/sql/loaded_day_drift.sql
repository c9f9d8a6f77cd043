SELECT request_day, id,
       CASE WHEN s.id IS NULL THEN 'late' WHEN f.id IS NULL THEN 'withdrawn'
            WHEN feed_updated > stored_updated THEN 'revised' WHEN feed_updated < stored_updated THEN 'stale'
       END AS drift,
       stored_updated, feed_updated
FROM (SELECT request_day, id, max(updated) AS feed_updated FROM typed_latest
      WHERE NOT stray AND id IS NOT NULL GROUP BY ALL) f
FULL JOIN (SELECT time::DATE AS request_day, id, updated AS stored_updated FROM raw_earthquakes) s
  USING (request_day, id)
WHERE drift IS NOT NULL AND request_day IN (SELECT time::DATE FROM raw_earthquakes)
  AND request_day IN (SELECT request_day FROM quake_feed)
