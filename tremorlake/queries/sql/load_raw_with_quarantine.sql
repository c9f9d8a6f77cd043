WITH judged AS (
  SELECT *, CASE WHEN stray THEN 'stray' WHEN NOT valid THEN 'invalid'
                 WHEN id IN (SELECT id FROM raw_earthquakes) THEN 'known' ELSE 'new' END AS outcome
  FROM typed_latest
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY outcome, id ORDER BY request_day, updated DESC) AS copy FROM judged
)
SELECT request_day, count(*) AS fetched_rows, count(*) FILTER (outcome = 'stray') AS stray_rows,
       count(*) FILTER (outcome = 'invalid') AS invalid_rows, count(*) FILTER (outcome = 'known') AS known_rows,
       count(*) FILTER (outcome = 'new' AND copy > 1) AS repeated_rows,
       count(*) FILTER (outcome = 'new' AND copy = 1) AS loaded_rows
FROM ranked GROUP BY request_day
