WITH batches AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM typed_latest
  WHERE NOT stray AND request_day IN (SELECT time::DATE FROM raw_earthquakes)
), replaced AS (
  SELECT request_day FROM batches b LEFT JOIN raw_earthquakes r USING (id) GROUP BY request_day
  HAVING bool_and(valid AND copies = 1 AND coalesce(r.time::DATE = request_day, true))
)
SELECT *, false AS restated FROM raw_earthquakes WHERE time::DATE NOT IN (FROM replaced)
UNION ALL
SELECT * EXCLUDE (request_day, fetched_at, stray, valid, copies), true FROM batches WHERE request_day IN (FROM replaced)
