-- The rows of the feed and of the landed files in the raw columns, each marked stray or not and valid or not.
SELECT origin, request_day, fetched_at, nullif(id, '') AS id, typed_time AS time, typed_latitude AS latitude,
       typed_longitude AS longitude, typed_depth AS depth, typed_mag AS mag, nullif(magtype, '') AS mag_type,
       typed_nst AS nst, typed_gap AS gap, typed_dmin AS dmin, typed_rms AS rms, nullif(net, '') AS net,
       typed_updated AS updated, nullif(place, '') AS place, nullif(type, '') AS type,
       typed_horizontalerror AS horizontal_error, typed_deptherror AS depth_error, typed_magerror AS mag_error,
       typed_magnst AS mag_nst, nullif(status, '') AS status, nullif(locationsource, '') AS location_source,
       nullif(magsource, '') AS mag_source,
       coalesce(typed_time::DATE != request_day, false) AS stray,
       coalesce(
         typed_time IS NOT NULL AND typed_updated IS NOT NULL
         AND list_count([typed_latitude, typed_longitude, typed_depth, typed_mag]) = 4
         AND list_count([typed_nst, typed_gap, typed_dmin, typed_rms,
                         typed_horizontalerror, typed_deptherror, typed_magerror, typed_magnst])
           = len([f FOR f IN [t.nst, t.gap, t.dmin, t.rms, horizontalerror, deptherror, magerror, magnst] IF f != ''])
         AND length(t.id) BETWEEN 1 AND 50 AND length(magtype) BETWEEN 1 AND 10 AND length(t.net) BETWEEN 1 AND 10
         AND length(t.place) BETWEEN 1 AND 100 AND length(t.type) BETWEEN 1 AND 50
         AND length(t.status) BETWEEN 1 AND 40
         AND length(locationsource) BETWEEN 1 AND 10 AND length(magsource) BETWEEN 1 AND 10, false) AS valid
FROM (
  SELECT *,
         [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(f AS DOUBLE))
               THEN try_cast(f AS DOUBLE) END
          FOR f IN [COLUMNS('^(latitude|longitude|depth|mag|nst|gap|dmin|rms|.*error|magnst)$')]][1] AS 'typed_\0',
         [CASE WHEN regexp_full_match(
                      f, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                    AND f NOT LIKE '0000%'
               THEN make_timestamp(epoch_us(try_cast(f AS TIMESTAMPTZ))) END
          FOR f IN [COLUMNS('^(time|updated)$')]][1] AS 'typed_\0'
  FROM (SELECT 'feed' AS origin, * FROM quake_feed
        UNION ALL BY NAME
        SELECT 'landed' AS origin, request_day::TIMESTAMP AS fetched_at, * FROM landed_records)) t
