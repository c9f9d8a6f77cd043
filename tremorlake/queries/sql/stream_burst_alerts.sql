WITH windows AS (
  SELECT net, date_trunc('hour', time) - to_hours(age) AS window_start, count(*) AS n
  FROM raw_earthquakes, generate_series(0, 5) ages(age) GROUP BY ALL
)
SELECT w.net, w.window_start, w.window_start + INTERVAL 6 HOUR AS window_end, w.n AS earthquakes_count,
       coalesce(p.n, 0) AS previous_count
FROM windows w LEFT JOIN windows p ON p.net = w.net AND p.window_start = w.window_start - INTERVAL 6 HOUR
WHERE w.n >= 10 AND w.n >= 3 * previous_count
