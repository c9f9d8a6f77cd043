WITH numbers AS (
  FROM (SELECT time::DATE AS event_date, * FROM raw_earthquakes)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    latitude, longitude, depth, mag, nst, gap, dmin, rms, horizontal_error, depth_error, mag_error, mag_nst))
), texts AS (
  FROM (SELECT time::DATE AS event_date, * FROM raw_earthquakes)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (id, mag_type, net, place, type, status, location_source, mag_source))
), times AS (
  FROM (SELECT time::DATE AS event_date, * FROM raw_earthquakes)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (time, updated))
)
SELECT event_date, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value, NULL::INT AS max_length
FROM numbers GROUP BY ALL
UNION ALL SELECT event_date, column_name, count(*), count(*) - count(v), count(DISTINCT v), NULL, NULL,
                 max(length(v))::INT FROM texts GROUP BY ALL
UNION ALL SELECT event_date, column_name, count(*), count(*) - count(v), count(DISTINCT v), NULL, NULL, NULL
          FROM times GROUP BY ALL
