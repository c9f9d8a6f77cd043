WITH calendar AS (
  SELECT unnest(generate_series(DATE '2025-07-19', max(day), INTERVAL 1 DAY))::DATE AS date_from
  FROM (SELECT request_day AS day FROM quake_feed UNION SELECT request_day FROM landed_files
        UNION SELECT time::DATE FROM raw_earthquakes UNION SELECT time::DATE FROM dim_time)
)
SELECT *, CASE WHEN in_star THEN 'build_marts' WHEN in_raw THEN 'build_star' WHEN in_landing THEN 'load_raw'
               ELSE 'land' END AS next_step
FROM (SELECT date_from, date_from + 1 AS date_to, date_from IN (SELECT request_day FROM quake_feed) AS in_feed,
             date_from IN (SELECT request_day FROM landed_files) AS in_landing,
             date_from IN (SELECT time::DATE FROM raw_earthquakes) AS in_raw,
             date_from IN (SELECT time::DATE FROM dim_time) AS in_star
      FROM calendar)
