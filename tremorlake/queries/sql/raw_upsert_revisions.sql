WITH candidates AS (
  SELECT * EXCLUDE (request_day, fetched_at, stray, valid), false AS stored FROM typed_feed WHERE valid
  UNION ALL SELECT *, true FROM raw_earthquakes
)
SELECT * EXCLUDE (stored), time::DATE AS event_date,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY 1 = row_number() OVER (
  PARTITION BY id
  ORDER BY updated DESC, stored DESC, time DESC, latitude DESC, longitude DESC, depth DESC, mag DESC, mag_type DESC,
           nst DESC NULLS LAST, gap DESC NULLS LAST, dmin DESC NULLS LAST, rms DESC NULLS LAST, net DESC, place DESC,
           type DESC, horizontal_error DESC NULLS LAST, depth_error DESC NULLS LAST, mag_error DESC NULLS LAST,
           mag_nst DESC NULLS LAST, status DESC, location_source DESC, mag_source DESC)
